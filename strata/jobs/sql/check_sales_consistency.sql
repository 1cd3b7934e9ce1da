-- Silver sales lines whose measures are missing, non-positive or still inconsistent.
WITH s AS @silver_sales@
SELECT sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price FROM s
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)
