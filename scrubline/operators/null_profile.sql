WITH counts AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE order_id IS NULL) AS c1, count(*) FILTER (WHERE date IS NULL) AS c2,
         count(*) FILTER (WHERE region IS NULL) AS c3, count(*) FILTER (WHERE product IS NULL) AS c4,
         count(*) FILTER (WHERE sales_rep IS NULL) AS c5,
         count(*) FILTER (WHERE quantity IS NULL OR isnan(quantity)) AS c6,
         count(*) FILTER (WHERE revenue IS NULL OR isnan(revenue)) AS c7,
         count(*) FILTER (WHERE status IS NULL) AS c8,
         count(*) FILTER (WHERE discount_pct IS NULL OR isnan(discount_pct)) AS c9,
         count(*) FILTER (WHERE customer_rating IS NULL OR isnan(customer_rating)) AS c10,
         count(*) FILTER (WHERE src_file IS NULL) AS c11, count(*) FILTER (WHERE src_line IS NULL) AS c12,
         count(*) FILTER (WHERE loaded_at IS NULL) AS c13
  FROM order_rows)
SELECT CAST(position AS INTEGER) AS position, column_name, CAST(null_cells AS BIGINT) AS null_cells,
       CAST(n AS BIGINT) AS rows, 13 AS columns
FROM counts, (VALUES
  (1, 'order_id'), (2, 'date'), (3, 'region'), (4, 'product'), (5, 'sales_rep'), (6, 'quantity'),
  (7, 'revenue'), (8, 'status'), (9, 'discount_pct'), (10, 'customer_rating'), (11, 'src_file'),
  (12, 'src_line'), (13, 'loaded_at')) AS cols(position, column_name),
  LATERAL (SELECT CASE position WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4 WHEN 5 THEN c5
                  WHEN 6 THEN c6 WHEN 7 THEN c7 WHEN 8 THEN c8 WHEN 9 THEN c9 WHEN 10 THEN c10
                  WHEN 11 THEN c11 WHEN 12 THEN c12 ELSE c13 END AS null_cells)
