-- Per order month and delivery status: lines and sales; lines without an order date fall under a NULL month.
WITH s AS @silver_sales@
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month,
       CASE WHEN sls_ship_dt IS NULL THEN 'unshipped'
            WHEN sls_due_dt IS NULL THEN 'no_due_date'
            WHEN sls_ship_dt > sls_due_dt THEN 'late'
            ELSE 'on_time' END AS status,
       count(*) AS lines, CAST(sum(sls_sales) AS BIGINT) AS sales
FROM s GROUP BY 1, 2
