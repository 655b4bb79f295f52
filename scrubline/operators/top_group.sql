WITH per AS (
  SELECT 'region' AS dimension, region AS v, coalesce(sum(CAST(net_revenue AS DECIMAL(28, 6))), 0) AS total FROM clean_sales WHERE region IS NOT NULL GROUP BY region
  UNION ALL SELECT 'product', product, coalesce(sum(CAST(net_revenue AS DECIMAL(28, 6))), 0) FROM clean_sales WHERE product IS NOT NULL GROUP BY product
  UNION ALL SELECT 'sales_rep', sales_rep, coalesce(sum(CAST(net_revenue AS DECIMAL(28, 6))), 0) FROM clean_sales WHERE sales_rep IS NOT NULL GROUP BY sales_rep
  UNION ALL SELECT 'status', status, coalesce(sum(CAST(net_revenue AS DECIMAL(28, 6))), 0) FROM clean_sales WHERE status IS NOT NULL GROUP BY status)
SELECT dimension, v AS top_value, CAST(total AS DOUBLE) AS net_revenue
FROM per QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY total DESC, v) = 1
