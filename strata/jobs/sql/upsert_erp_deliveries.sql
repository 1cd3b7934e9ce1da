-- Silver ERP tables after merging delivered files by id: the newest file's last line replaces what was there.
WITH firsts AS (
  SELECT file_name, min(delivered_at) AS delivered_at FROM erp_extract_lines GROUP BY file_name
), l AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM erp_extract_lines SEMI JOIN firsts USING (file_name, delivered_at)
  WHERE line_no <> 1 AND regexp_replace(line, '\r$', '') <> ''
), d AS (
  SELECT nullif(f[1], '') AS cid, TRY_CAST(nullif(f[2], '') AS DATE) AS bdate, nullif(f[3], '') AS gen, file_name, line_no FROM l WHERE starts_with(file_name, 'source_erp/cust_az12_') AND len(f) = 3 AND f[1] <> '' AND length(f[1]) <= 50 AND (f[2] = '' OR (regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[2] AS DATE) IS NOT NULL)) AND length(f[3]) <= 50
  UNION ALL SELECT cid, bdate, gen, NULL, NULL FROM erp_cust_az12
), o AS (
  SELECT nullif(f[1], '') AS cid, nullif(f[2], '') AS cntry, file_name, line_no FROM l WHERE starts_with(file_name, 'source_erp/loc_a101_') AND len(f) = 2 AND f[1] <> '' AND length(f[1]) <= 50 AND length(f[2]) <= 50
  UNION ALL SELECT cid, cntry, NULL, NULL FROM erp_loc_a101
), c AS (
  SELECT nullif(f[1], '') AS id, nullif(f[2], '') AS cat, nullif(f[3], '') AS subcat, nullif(f[4], '') AS maintenance, file_name, line_no FROM l WHERE starts_with(file_name, 'source_erp/px_cat_g1v2_') AND len(f) = 4 AND f[1] <> '' AND length(f[1]) <= 50 AND length(f[2]) <= 50 AND length(f[3]) <= 50 AND length(f[4]) <= 50
  UNION ALL SELECT id, cat, subcat, maintenance, NULL, NULL FROM erp_px_cat_g1v2
), cleaned AS (
  SELECT 'erp_cust_az12' AS table_name,
         CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS key_value,
         CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
         CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
              WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END AS gen,
         NULL AS cntry, NULL AS cat, NULL AS subcat, NULL AS maintenance, file_name, line_no FROM d
  UNION ALL
  SELECT 'erp_loc_a101', replace(cid, '-', ''), NULL, NULL, CASE WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'Germany' WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States' ELSE cntry END, NULL, NULL, NULL, file_name, line_no FROM o
  UNION ALL
  SELECT 'erp_px_cat_g1v2', id, NULL, NULL, NULL, cat, subcat, maintenance, file_name, line_no FROM c
), ranked AS (
  SELECT *, max(file_name) OVER k AS newest,
         row_number() OVER (PARTITION BY table_name, upper(rtrim(key_value, ' ')) ORDER BY file_name DESC NULLS LAST, line_no DESC) AS place
  FROM cleaned WINDOW k AS (PARTITION BY table_name, upper(rtrim(key_value, ' ')))
)
SELECT table_name, key_value, bdate, gen, cntry, cat, subcat, maintenance, file_name
FROM ranked WHERE newest IS NULL OR place = 1
