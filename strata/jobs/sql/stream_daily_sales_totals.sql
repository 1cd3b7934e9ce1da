-- Daily repaired sales of the accepted lines of each sales file's first delivery.
WITH s AS (
  SELECT CASE WHEN sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
              ELSE CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date,
         CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                        OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                   THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) ELSE sls_sales END AS INTEGER) AS sales,
         sls_quantity
  FROM @ingest_sales_deliveries@
)
SELECT order_date, count(*) AS lines, CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales,
       CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS total_quantity
FROM s WHERE order_date IS NOT NULL GROUP BY order_date
