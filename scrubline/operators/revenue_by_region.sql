SELECT region, CAST(coalesce(sum(CAST(net_revenue AS DECIMAL(28, 6))), 0) AS DOUBLE) AS net_revenue
FROM clean_sales WHERE region IS NOT NULL GROUP BY region ORDER BY net_revenue DESC, region
