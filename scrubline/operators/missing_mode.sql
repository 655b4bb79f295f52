SELECT order_id, date, region, product,
       coalesce(sales_rep, (SELECT sales_rep FROM order_rows WHERE sales_rep IS NOT NULL
                            GROUP BY sales_rep ORDER BY count(*) DESC, sales_rep LIMIT 1)) AS sales_rep,
       quantity, revenue, status, discount_pct, customer_rating, src_file, src_line, loaded_at
FROM order_rows
