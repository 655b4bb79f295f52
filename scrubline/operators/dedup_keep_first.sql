SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at, src_file, src_line) AS rn FROM order_rows)
WHERE rn = 1
