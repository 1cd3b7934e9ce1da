-- Raw amount and price beside the repaired values, for quantities above one.
WITH s AS (
  SELECT sls_ord_num, sls_quantity, sls_sales AS old_sales, sls_price AS old_price,
    CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
              THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) ELSE sls_sales END AS INTEGER) AS new_sales,
    CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
              THEN CAST(sls_sales AS BIGINT) // nullif(CAST(sls_quantity AS BIGINT), 0) ELSE sls_price END AS INTEGER) AS new_price
  FROM crm_sales_details WHERE sls_quantity > 1
)
SELECT *, NOT (new_sales IS NOT DISTINCT FROM old_sales AND new_price IS NOT DISTINCT FROM old_price) AS changed FROM s
