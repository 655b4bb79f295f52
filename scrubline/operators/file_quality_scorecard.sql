WITH firsts AS (
  SELECT src_file, count(*) AS kept FROM (
    SELECT src_file FROM order_rows QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at, src_file, src_line) = 1)
  GROUP BY src_file),
per AS (
  SELECT src_file, count(*) AS rows, count(DISTINCT src_line) AS lines,
         sum((order_id IS NULL)::INT + (date IS NULL)::INT + (region IS NULL)::INT + (product IS NULL)::INT
             + (sales_rep IS NULL)::INT + (quantity IS NULL OR isnan(quantity))::INT
             + (revenue IS NULL OR isnan(revenue))::INT + (status IS NULL)::INT
             + (discount_pct IS NULL OR isnan(discount_pct))::INT
             + (customer_rating IS NULL OR isnan(customer_rating))::INT) AS null_cells,
         count(*) FILTER (WHERE date IS NOT NULL AND (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(date, '0000') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) IS NULL) AS bad_dates,
         count(*) FILTER (WHERE revenue IN (-999, 99999, 9999999.99)) AS sentinel_revenue
  FROM order_rows GROUP BY src_file)
SELECT src_file, CAST(rows AS BIGINT) AS rows, CAST(rows - lines AS BIGINT) AS repeated_lines,
       CAST(null_cells AS BIGINT) AS null_cells, CAST(bad_dates AS BIGINT) AS bad_dates,
       CAST(sentinel_revenue AS BIGINT) AS sentinel_revenue, CAST(rows - coalesce(kept, 0) AS BIGINT) AS later_copies
FROM per LEFT JOIN firsts USING (src_file)
