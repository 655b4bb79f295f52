WITH raw AS (
  SELECT 'region' AS column_name, region AS raw FROM order_rows
  UNION ALL SELECT 'product', product FROM order_rows
  UNION ALL SELECT 'status', status FROM order_rows
  UNION ALL SELECT 'sales_rep', sales_rep FROM order_rows),
labelled AS (SELECT column_name, raw, nullif(array_to_string(list_transform(range(1, length(regexp_replace(raw, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) + 1), lambda i: CASE WHEN i = 1 OR lower(substring(regexp_replace(raw, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), i - 1, 1)) = upper(substring(regexp_replace(raw, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), i - 1, 1)) THEN upper(substring(regexp_replace(raw, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), i, 1)) ELSE lower(substring(regexp_replace(raw, '^[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), i, 1)) END), ''), 'None') AS label FROM raw WHERE raw IS NOT NULL)
SELECT column_name, label, CAST(count(DISTINCT raw) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS rows
FROM labelled WHERE label IS NOT NULL GROUP BY column_name, label
