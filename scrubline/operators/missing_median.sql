WITH ranked AS (
  SELECT revenue AS v, row_number() OVER (ORDER BY revenue) - 1 AS r, count(*) OVER () AS n
  FROM order_rows WHERE revenue IS NOT NULL AND NOT isnan(revenue)),
median AS (SELECT (min(v) + max(v)) / 2 AS fill FROM ranked WHERE r IN ((n - 1) // 2, n // 2))
SELECT order_id, date, region, product, sales_rep, quantity,
       CASE WHEN revenue IS NULL OR isnan(revenue) THEN coalesce((SELECT fill FROM median), revenue) ELSE revenue END AS revenue,
       status, discount_pct, customer_rating, src_file, src_line, loaded_at
FROM order_rows
