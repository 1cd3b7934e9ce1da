-- Rows breaking each rule in the raw tables and in silver.
WITH c AS @silver_customers@, p AS @silver_products@, s AS @silver_sales@, d AS @silver_demographics@, g AS @silver_categories@
SELECT 'leading_space' AS check_name, 'crm_cust_info' AS table_name,
    (SELECT count(*) FROM crm_cust_info WHERE (cst_key LIKE ' %' AND trim(cst_key, ' ') <> '') OR (cst_lastname LIKE ' %' AND trim(cst_lastname, ' ') <> '')) AS bronze_rows,
    (SELECT count(*) FROM c WHERE (cst_key LIKE ' %' AND trim(cst_key, ' ') <> '') OR (cst_lastname LIKE ' %' AND trim(cst_lastname, ' ') <> '')) AS silver_rows
UNION ALL SELECT 'gender' AS check_name, 'crm_cust_info' AS table_name,
    (SELECT count(*) FROM crm_cust_info WHERE cst_gndr IS NULL OR cst_gndr NOT IN ('Female', 'Male', 'N/A')) AS bronze_rows,
    (SELECT count(*) FROM c WHERE cst_gndr IS NULL OR cst_gndr NOT IN ('Female', 'Male', 'N/A')) AS silver_rows
UNION ALL SELECT 'leading_space' AS check_name, 'crm_prd_info' AS table_name,
    (SELECT count(*) FROM crm_prd_info WHERE prd_nm LIKE ' %' AND trim(prd_nm, ' ') <> '') AS bronze_rows,
    (SELECT count(*) FROM p WHERE prd_nm LIKE ' %' AND trim(prd_nm, ' ') <> '') AS silver_rows
UNION ALL SELECT 'validity' AS check_name, 'crm_prd_info' AS table_name,
    (SELECT count(*) FROM crm_prd_info WHERE prd_end_dt < prd_start_dt) AS bronze_rows,
    (SELECT count(*) FROM p WHERE prd_end_dt < prd_start_dt) AS silver_rows
UNION ALL SELECT 'measures' AS check_name, 'crm_sales_details' AS table_name,
    (SELECT count(*) FROM crm_sales_details WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
      OR sls_sales <> CAST(sls_quantity AS BIGINT) * sls_price) AS bronze_rows,
    (SELECT count(*) FROM s WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
      OR sls_sales <> CAST(sls_quantity AS BIGINT) * sls_price) AS silver_rows
UNION ALL SELECT 'gender' AS check_name, 'erp_cust_az12' AS table_name,
    (SELECT count(*) FROM erp_cust_az12 WHERE gen IS NULL OR gen NOT IN ('Female', 'Male', 'N/A')) AS bronze_rows,
    (SELECT count(*) FROM d WHERE gen IS NULL OR gen NOT IN ('Female', 'Male', 'N/A')) AS silver_rows
UNION ALL SELECT 'birthdate' AS check_name, 'erp_cust_az12' AS table_name,
    (SELECT count(*) FROM erp_cust_az12 WHERE bdate > DATE '2025-01-01') AS bronze_rows,
    (SELECT count(*) FROM d WHERE bdate > DATE '2025-01-01') AS silver_rows
UNION ALL SELECT 'leading_space' AS check_name, 'erp_px_cat_g1v2' AS table_name,
    (SELECT count(*) FROM erp_px_cat_g1v2 WHERE (cat LIKE ' %' AND trim(cat, ' ') <> '') OR (subcat LIKE ' %' AND trim(subcat, ' ') <> '') OR (maintenance LIKE ' %' AND trim(maintenance, ' ') <> '')) AS bronze_rows,
    (SELECT count(*) FROM g WHERE (cat LIKE ' %' AND trim(cat, ' ') <> '') OR (subcat LIKE ' %' AND trim(subcat, ' ') <> '') OR (maintenance LIKE ' %' AND trim(maintenance, ' ') <> '')) AS silver_rows
UNION ALL SELECT 'key' AS check_name, 'crm_cust_info' AS table_name,
    (SELECT count(*) FROM crm_cust_info WHERE cst_id IS NULL OR cst_id IN (SELECT cst_id FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1)) AS bronze_rows,
    (SELECT count(*) FROM c WHERE cst_id IS NULL OR cst_id IN (SELECT cst_id FROM c GROUP BY cst_id HAVING count(*) > 1)) AS silver_rows
UNION ALL SELECT 'key' AS check_name, 'crm_prd_info' AS table_name,
    (SELECT count(*) FROM crm_prd_info WHERE prd_id IS NULL OR prd_id IN (SELECT prd_id FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1)) AS bronze_rows,
    (SELECT count(*) FROM p WHERE prd_id IS NULL OR prd_id IN (SELECT prd_id FROM p GROUP BY prd_id HAVING count(*) > 1)) AS silver_rows
