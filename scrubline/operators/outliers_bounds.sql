WITH ranked AS (
  SELECT revenue AS v, row_number() OVER (ORDER BY revenue) - 1 AS r, count(*) OVER () AS n
  FROM order_rows WHERE revenue IS NOT NULL AND NOT isnan(revenue)),
spots AS (
  SELECT p, floor(p * (n - 1)) AS lo, least(floor(p * (n - 1)) + 1, n - 1) AS hi, p * (n - 1) - floor(p * (n - 1)) AS t
  FROM (SELECT DISTINCT n FROM ranked), (VALUES (0.25), (0.75)) AS q(p)),
quartiles AS (
  SELECT s.p, CASE WHEN s.t >= 0.5 THEN max(CASE WHEN r = s.hi THEN v END) - (max(CASE WHEN r = s.hi THEN v END) - max(CASE WHEN r = s.lo THEN v END)) * (1 - s.t)
                   ELSE max(CASE WHEN r = s.lo THEN v END) + (max(CASE WHEN r = s.hi THEN v END) - max(CASE WHEN r = s.lo THEN v END)) * s.t END AS q
  FROM spots s, ranked WHERE r IN (s.lo, s.hi) GROUP BY s.p, s.t),
fence AS (
  SELECT q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
  FROM (SELECT max(CASE WHEN p = 0.25 THEN q END) AS q1, max(CASE WHEN p = 0.75 THEN q END) AS q3 FROM quartiles))
SELECT order_id, date, region, product, sales_rep, quantity, revenue, status, discount_pct, customer_rating, src_file, src_line, loaded_at FROM order_rows, fence
WHERE revenue IS NULL OR isnan(revenue) OR revenue BETWEEN 0 AND fence.upper
