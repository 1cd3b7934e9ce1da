-- Normalised product keys holding at least 1% of the sales lines that have a product.
WITH k AS (SELECT upper(rtrim(sls_prd_key, ' ')) AS product_key FROM crm_sales_details WHERE sls_prd_key IS NOT NULL),
c AS (SELECT product_key, count(*) AS approx_lines FROM k GROUP BY product_key)
SELECT * FROM c WHERE approx_lines >= 0.01 * (SELECT count(*) FROM k)
