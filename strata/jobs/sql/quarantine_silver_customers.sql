-- Bronze customer rows that silver leaves out, with the reason.
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date NULLS FIRST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
             cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS rn
  FROM crm_cust_info
)
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
       CASE WHEN cst_id IS NULL THEN 'null_id' ELSE 'duplicate_id' END AS reason
FROM r WHERE cst_id IS NULL OR rn > 1
