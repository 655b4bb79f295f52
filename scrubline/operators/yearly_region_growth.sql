WITH per AS (
  SELECT region, year, coalesce(sum(CAST(net_revenue AS DECIMAL(28, 6))), 0) AS total
  FROM clean_sales WHERE region IS NOT NULL AND year IS NOT NULL GROUP BY region, year)
SELECT a.region, a.year, CAST(a.total AS DOUBLE) AS net_revenue,
       CASE WHEN b.total IS NOT NULL AND b.total <> 0
            THEN round_even(100.0 * (CAST(a.total AS DOUBLE) / CAST(b.total AS DOUBLE) - 1.0) * 10, 0) / 10 + 0.0 END AS growth_pct
FROM per a LEFT JOIN per b ON a.region = b.region AND b.year = a.year - 1
