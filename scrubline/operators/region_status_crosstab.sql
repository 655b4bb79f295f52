WITH per AS (
  SELECT region, status, CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(sum(CAST(net_revenue AS DECIMAL(28, 6))), 0) AS DOUBLE) AS net_revenue
  FROM clean_sales WHERE region IS NOT NULL AND status IS NOT NULL GROUP BY region, status)
SELECT region, status, orders, net_revenue,
       round_even(100.0 * orders / sum(orders) OVER (PARTITION BY region) * 10, 0) / 10 + 0.0 AS share_of_region_pct
FROM per
