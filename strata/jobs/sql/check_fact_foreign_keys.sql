-- Fact rows whose customer or product key is NULL or names no dimension row.
WITH s AS @silver_sales@, p AS @dim_products@, c AS @dim_customers@,
f AS (
  SELECT s.*, p.product_key, c.customer_key FROM s
  LEFT JOIN p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
  LEFT JOIN c ON s.sls_cust_id = c.customer_id
)
SELECT 'customer' AS dimension, sls_ord_num AS order_number, CAST(sls_cust_id AS VARCHAR) AS natural_key, sls_order_dt AS order_date
FROM f WHERE customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM c)
UNION ALL
SELECT 'product', sls_ord_num, sls_prd_key, sls_order_dt
FROM f WHERE product_key IS NULL OR product_key NOT IN (SELECT product_key FROM p)
