-- Per sales file (first delivery): accepted lines and those ordered over 30 days before the file date.
WITH s AS (
  SELECT file_name,
         CAST(strptime(regexp_extract(file_name, 'sales_details_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS file_date,
         CASE WHEN sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
              ELSE CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date
  FROM @ingest_sales_deliveries@
)
SELECT file_name, any_value(file_date) AS file_date, count(*) AS accepted,
       count(*) FILTER (WHERE order_date < file_date - INTERVAL 30 DAY) AS late_lines, min(order_date) AS oldest_order_date
FROM s GROUP BY file_name
