SELECT strftime(date, '%Y-%m') AS month, CAST(coalesce(sum(CAST(net_revenue AS DECIMAL(28, 6))), 0) AS DOUBLE) AS net_revenue
FROM clean_sales WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1
