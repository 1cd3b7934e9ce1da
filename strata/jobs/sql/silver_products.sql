-- Silver product versions: key split, cost defaulted, line decoded, validity rebuilt
-- over the whole raw key (ignoring case and trailing spaces).
SELECT
  prd_id,
  replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
  substring(prd_key, 7) AS prd_key,
  prd_nm,
  coalesce(prd_cost, 0) AS prd_cost,
  CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
       WHEN 'S' THEN 'Other sales' WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
  CAST(prd_start_dt AS DATE) AS prd_start_dt,
  CAST(lead(prd_start_dt) OVER (
         PARTITION BY upper(rtrim(prd_key, ' '))
         ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST) AS DATE) - 1 AS prd_end_dt,
  TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM crm_prd_info
