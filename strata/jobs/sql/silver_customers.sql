-- Silver customers: one row per non-NULL cst_id (earliest create date, NULL first,
-- ties on the other columns), names trimmed of spaces, codes decoded.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date NULLS FIRST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
             cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS rn
  FROM crm_cust_info
  WHERE cst_id IS NOT NULL
)
SELECT
  cst_id,
  cst_key,
  trim(cst_firstname, ' ') AS cst_firstname,
  trim(cst_lastname, ' ') AS cst_lastname,
  CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
  CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
  cst_create_date,
  TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM ranked
WHERE rn = 1
