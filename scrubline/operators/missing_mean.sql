SELECT order_id, date, region, product, sales_rep, quantity, revenue, status, discount_pct,
       CASE WHEN customer_rating IS NULL OR isnan(customer_rating)
            THEN coalesce((SELECT round_even(avg(CAST(customer_rating AS DECIMAL(28, 6))) * 100, 0) / 100 + 0.0
                           FROM order_rows WHERE NOT isnan(customer_rating)), customer_rating)
            ELSE customer_rating END AS customer_rating,
       src_file, src_line, loaded_at
FROM order_rows
