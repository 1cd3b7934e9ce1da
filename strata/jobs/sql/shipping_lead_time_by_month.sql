-- Per order month: lines, dated lines, average and longest days to ship, late shipments.
WITH s AS @silver_sales@
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(*) AS lines, count(sls_ship_dt) AS dated_lines,
       avg(sls_ship_dt - sls_order_dt) AS avg_days, CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS shipped_late
FROM s WHERE sls_order_dt IS NOT NULL GROUP BY 1
