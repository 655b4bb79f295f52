SELECT CAST(count(date) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE date IS NOT NULL AND NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND NOT starts_with(date, '0000') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)) AS BIGINT) AS coerced,
       CAST(count(*) FILTER (WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND NOT starts_with(date, '0000') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL) AS BIGINT) AS parsed
FROM order_rows
