WITH per AS (
  SELECT product, CAST(count(order_id) AS BIGINT) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_sold,
         CAST(round_even(coalesce(sum(CAST(net_revenue AS DECIMAL(28, 6))), 0), 2) AS DOUBLE) AS net_revenue,
         CAST(round_even(sum(CAST(discount_pct AS DECIMAL(28, 6))) / count(discount_pct), 2) AS DOUBLE) AS avg_discount
  FROM clean_sales WHERE product IS NOT NULL GROUP BY product)
SELECT *, CASE WHEN units_sold <> 0 THEN round_even(net_revenue / units_sold * 100, 0) / 100 + 0.0 END AS revenue_per_unit
FROM per ORDER BY net_revenue DESC, product
