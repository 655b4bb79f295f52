WITH parsed AS (
  SELECT order_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, region, product, sales_rep, quantity, revenue, status, discount_pct,
         customer_rating, src_file, src_line, loaded_at
  FROM order_rows)
SELECT *, CAST(year(date) AS INTEGER) AS year, monthname(date) AS month, 'Q' || CAST(quarter(date) AS VARCHAR) AS quarter
FROM parsed
