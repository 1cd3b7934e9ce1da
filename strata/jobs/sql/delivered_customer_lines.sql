-- Every delivered customer data line (all deliveries), split into fields, with its verdict.
WITH l AS (
  SELECT file_name, delivered_at, line_no, regexp_replace(line, '\r$', '') AS line
  FROM extract_lines WHERE starts_with(file_name, 'source_crm/cust_info_')
), p AS (
  SELECT *, string_split(line, ',') AS f FROM l WHERE line_no <> 1 AND line <> ''
), v AS (
  SELECT *, nullif(f[1], '') AS c1, nullif(f[2], '') AS c2, nullif(f[3], '') AS c3, nullif(f[4], '') AS c4,
         nullif(f[5], '') AS c5, nullif(f[6], '') AS c6, nullif(f[7], '') AS c7
  FROM p
)
SELECT file_name, line_no, delivered_at,
       TRY_CAST(c1 AS BIGINT) AS cst_id, c2 AS cst_key, c3 AS cst_firstname, c4 AS cst_lastname,
       c5 AS cst_marital_status, c6 AS cst_gndr, TRY_CAST(c7 AS DATE) AS cst_create_date,
       len(f) = 7
       AND (c1 IS NULL OR (regexp_full_match(c1, '-?[0-9]+') AND TRY_CAST(c1 AS BIGINT) IS NOT NULL))
       AND (c2 IS NULL OR length(c2) <= 50) AND (c3 IS NULL OR length(c3) <= 50) AND (c4 IS NULL OR length(c4) <= 50)
       AND (c5 IS NULL OR length(c5) <= 50) AND (c6 IS NULL OR length(c6) <= 50)
       AND (c7 IS NULL OR (regexp_full_match(c7, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(c7 AS DATE) IS NOT NULL)) AS accepted
FROM v
