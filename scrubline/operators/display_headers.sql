WITH summary AS (
  SELECT region, CAST(count(order_id) AS DOUBLE) AS "Orders",
         CAST(round_even(coalesce(sum(CAST(revenue AS DECIMAL(28, 6))), 0), 2) AS DOUBLE) AS "Total Revenue",
         CAST(round_even(coalesce(sum(CAST(net_revenue AS DECIMAL(28, 6))), 0), 2) AS DOUBLE) AS "Net Revenue",
         CAST(round_even(sum(CAST(net_revenue AS DECIMAL(28, 6))) / count(net_revenue), 2) AS DOUBLE) AS "Avg Order Value",
         CAST(round_even(sum(CAST(customer_rating AS DECIMAL(28, 6))) / count(customer_rating), 2) AS DOUBLE) AS "Avg Rating"
  FROM clean_sales WHERE region IS NOT NULL GROUP BY region)
SELECT region, measure, value FROM summary
UNPIVOT INCLUDE NULLS (value FOR measure IN ("Orders", "Total Revenue", "Net Revenue", "Avg Order Value", "Avg Rating"))
