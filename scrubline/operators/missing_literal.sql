SELECT order_id, date, region, product, sales_rep, quantity, revenue,
       coalesce(status, 'Unknown') AS status,
       CASE WHEN discount_pct IS NULL OR isnan(discount_pct) THEN 0.0 ELSE discount_pct END AS discount_pct,
       customer_rating, src_file, src_line, loaded_at
FROM order_rows
