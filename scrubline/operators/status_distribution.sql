SELECT status, CAST(count(*) AS BIGINT) AS orders
FROM clean_sales WHERE status IS NOT NULL GROUP BY status ORDER BY orders DESC, status
