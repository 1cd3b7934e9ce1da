-- Average repaired sales amount per order, by order month.
WITH s AS @silver_sales@
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(DISTINCT sls_ord_num) AS orders,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales,
       CAST(coalesce(sum(sls_sales), 0) AS DOUBLE) / count(DISTINCT sls_ord_num) AS avg_order_value
FROM s WHERE sls_order_dt IS NOT NULL GROUP BY 1
