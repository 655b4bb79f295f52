SELECT strftime(date, '%Y-%m') AS month, product, CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(CAST(net_revenue AS DECIMAL(28, 6))), 0) AS DOUBLE) AS net_revenue
FROM clean_sales WHERE product IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
