SELECT * FROM order_rows WHERE date IS NOT NULL
