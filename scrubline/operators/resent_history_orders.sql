WITH lines AS (SELECT DISTINCT order_id, src_file, src_line, date FROM order_rows)
SELECT l.order_id, l.src_file, l.src_line, h.date AS history_date,
       CASE WHEN regexp_full_match(l.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(l.date, '0000') THEN CAST(try_strptime(l.date, '%Y-%m-%d') AS DATE) END AS landed_date,
       coalesce(CASE WHEN regexp_full_match(l.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(l.date, '0000') THEN CAST(try_strptime(l.date, '%Y-%m-%d') AS DATE) END = h.date, false) AS same_date
FROM lines l JOIN order_history h ON l.order_id = h.order_id
