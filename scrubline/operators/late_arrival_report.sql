WITH first_lines AS (
  SELECT * FROM order_rows QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at, src_file, src_line) = 1),
dated AS (SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d, loaded_at FROM first_lines)
SELECT strftime(d, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE date_diff('day', d, CAST(loaded_at AS DATE)) > 30) AS BIGINT) AS late_orders,
       CAST(max(date_diff('day', d, CAST(loaded_at AS DATE))) AS INTEGER) AS max_lag_days
FROM dated WHERE d IS NOT NULL GROUP BY 1
