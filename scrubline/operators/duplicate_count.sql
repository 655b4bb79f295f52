SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_rows)) AS BIGINT) AS distinct_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_rows)) AS BIGINT) AS duplicates,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_rows)) AS BIGINT) AS exact_repeats
FROM order_rows
