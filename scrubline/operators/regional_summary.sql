SELECT region, CAST(count(order_id) AS BIGINT) AS orders,
       CAST(round_even(coalesce(sum(CAST(revenue AS DECIMAL(28, 6))), 0), 2) AS DOUBLE) AS total_revenue,
       CAST(round_even(coalesce(sum(CAST(net_revenue AS DECIMAL(28, 6))), 0), 2) AS DOUBLE) AS net_revenue,
       CAST(round_even(sum(CAST(net_revenue AS DECIMAL(28, 6))) / count(net_revenue), 2) AS DOUBLE) AS avg_order_value,
       CAST(round_even(sum(CAST(customer_rating AS DECIMAL(28, 6))) / count(customer_rating), 2) AS DOUBLE) AS avg_rating
FROM clean_sales WHERE region IS NOT NULL GROUP BY region ORDER BY net_revenue DESC, region
