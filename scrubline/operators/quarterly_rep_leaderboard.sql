WITH per AS (
  SELECT year, quarter, sales_rep, coalesce(sum(CAST(net_revenue AS DECIMAL(28, 6))), 0) AS total
  FROM clean_sales WHERE sales_rep IS NOT NULL AND year IS NOT NULL GROUP BY year, quarter, sales_rep)
SELECT year, quarter, CAST(rank AS INTEGER) AS rank, sales_rep, CAST(total AS DOUBLE) AS net_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY year, quarter ORDER BY total DESC, sales_rep) AS rank FROM per)
WHERE rank <= 3
