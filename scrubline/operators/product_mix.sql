WITH per AS (
  SELECT product, coalesce(sum(CAST(net_revenue AS DECIMAL(28, 6))), 0) AS total FROM clean_sales WHERE product IS NOT NULL GROUP BY product),
grand AS (SELECT sum(total) AS g FROM per)
SELECT product, CAST(total AS DOUBLE) AS net_revenue,
       CASE WHEN g <> 0 THEN round_even(100.0 * CAST(total AS DOUBLE) / CAST(g AS DOUBLE) * 10, 0) / 10 + 0.0 END AS share_pct
FROM per, grand ORDER BY net_revenue DESC, product
