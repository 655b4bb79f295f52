SELECT CAST(row_number() OVER (ORDER BY total DESC, sales_rep) AS INTEGER) AS rank, sales_rep,
       CAST(total AS DOUBLE) AS net_revenue, row_number() OVER (ORDER BY total DESC, sales_rep) = 1 AS top_performer
FROM (SELECT sales_rep, coalesce(sum(CAST(net_revenue AS DECIMAL(28, 6))), 0) AS total FROM clean_sales
      WHERE sales_rep IS NOT NULL GROUP BY sales_rep)
ORDER BY total DESC, sales_rep LIMIT 8
