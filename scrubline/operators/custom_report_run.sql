SELECT CAST(floor(discount_pct / 5) * 5 AS INT) AS band_from, count(order_id) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(CAST(net_revenue AS DECIMAL(28, 6))), 0) AS DOUBLE) AS net_revenue,
       CAST(sum(CAST(net_revenue AS DECIMAL(28, 6))) AS DOUBLE) / nullif(count(net_revenue), 0) AS avg_net_revenue
FROM clean_sales WHERE discount_pct IS NOT NULL GROUP BY ALL
