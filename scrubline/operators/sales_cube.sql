SELECT region, product, status, month, count(order_id) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(CAST(net_revenue AS DECIMAL(28, 6))), 0) AS DOUBLE) AS net_revenue,
       CAST(sum(CAST(net_revenue AS DECIMAL(28, 6))) AS DOUBLE) / nullif(count(net_revenue), 0) AS avg_order_value,
       CAST(sum(CAST(customer_rating AS DECIMAL(28, 6))) AS DOUBLE) / nullif(count(customer_rating), 0) AS avg_rating
FROM (SELECT * REPLACE (strftime(date, '%Y-%m') AS month) FROM clean_sales)
GROUP BY CUBE (region, product, status, month)
HAVING (grouping(region) = 1 OR region IS NOT NULL) AND (grouping(product) = 1 OR product IS NOT NULL)
   AND (grouping(status) = 1 OR status IS NOT NULL)
