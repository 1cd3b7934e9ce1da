-- Every delivered sales data line (all deliveries), split into fields, with its verdict.
WITH l AS (
  SELECT file_name, delivered_at, line_no, regexp_replace(line, '\r$', '') AS line
  FROM extract_lines WHERE starts_with(file_name, 'source_crm/sales_details_')
), p AS (
  SELECT *, string_split(line, ',') AS f FROM l WHERE line_no <> 1 AND line <> ''
), v AS (
  SELECT *, nullif(f[1], '') AS c1, nullif(f[2], '') AS c2, nullif(f[3], '') AS c3, nullif(f[4], '') AS c4,
         nullif(f[5], '') AS c5, nullif(f[6], '') AS c6, nullif(f[7], '') AS c7, nullif(f[8], '') AS c8,
         nullif(f[9], '') AS c9
  FROM p
)
SELECT file_name, line_no, delivered_at,
       c1 AS sls_ord_num, c2 AS sls_prd_key, TRY_CAST(c3 AS BIGINT) AS sls_cust_id,
       TRY_CAST(c4 AS INTEGER) AS sls_order_dt, TRY_CAST(c5 AS INTEGER) AS sls_ship_dt, TRY_CAST(c6 AS INTEGER) AS sls_due_dt,
       TRY_CAST(c7 AS INTEGER) AS sls_sales, TRY_CAST(c8 AS INTEGER) AS sls_quantity, TRY_CAST(c9 AS INTEGER) AS sls_price,
       len(f) = 9
       AND (c1 IS NULL OR length(c1) <= 50) AND (c2 IS NULL OR length(c2) <= 50)
       AND (c3 IS NULL OR (regexp_full_match(c3, '-?[0-9]+') AND TRY_CAST(c3 AS BIGINT) IS NOT NULL))
       AND (c4 IS NULL OR (regexp_full_match(c4, '-?[0-9]+') AND TRY_CAST(c4 AS INTEGER) IS NOT NULL))
       AND (c5 IS NULL OR (regexp_full_match(c5, '-?[0-9]+') AND TRY_CAST(c5 AS INTEGER) IS NOT NULL))
       AND (c6 IS NULL OR (regexp_full_match(c6, '-?[0-9]+') AND TRY_CAST(c6 AS INTEGER) IS NOT NULL))
       AND (c7 IS NULL OR (regexp_full_match(c7, '-?[0-9]+') AND TRY_CAST(c7 AS INTEGER) IS NOT NULL))
       AND (c8 IS NULL OR (regexp_full_match(c8, '-?[0-9]+') AND TRY_CAST(c8 AS INTEGER) IS NOT NULL))
       AND (c9 IS NULL OR (regexp_full_match(c9, '-?[0-9]+') AND TRY_CAST(c9 AS INTEGER) IS NOT NULL)) AS accepted
FROM v
