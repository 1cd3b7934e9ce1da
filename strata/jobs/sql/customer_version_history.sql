-- Dated versions of each customer from bronze and delivered rows, cleaned as silver.
WITH d AS @ingest_customer_deliveries@,
u AS (
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date FROM crm_cust_info
  UNION ALL
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date FROM d
), c AS (
  SELECT DISTINCT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
    cst_create_date AS valid_from
  FROM u WHERE cst_id IS NOT NULL
)
SELECT cst_id,
       CAST(row_number() OVER w AS INTEGER) AS version,
       cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, valid_from,
       CAST(lead(valid_from) OVER w - 1 AS DATE) AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM c
WINDOW w AS (PARTITION BY cst_id ORDER BY valid_from NULLS FIRST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
             cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST)
