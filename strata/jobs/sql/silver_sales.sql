-- Silver sales lines: integer dates parsed, amount and price repaired from the originals.
SELECT
  sls_ord_num,
  sls_prd_key,
  sls_cust_id,
  CASE WHEN sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
       ELSE CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
  CASE WHEN sls_ship_dt = 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8 THEN NULL
       ELSE CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
  CASE WHEN sls_due_dt = 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 THEN NULL
       ELSE CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
  CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                 OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
            THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
            ELSE sls_sales END AS INTEGER) AS sls_sales,
  sls_quantity,
  CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(sls_sales AS BIGINT) // nullif(CAST(sls_quantity AS BIGINT), 0)
            ELSE sls_price END AS INTEGER) AS sls_price,
  TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM crm_sales_details
