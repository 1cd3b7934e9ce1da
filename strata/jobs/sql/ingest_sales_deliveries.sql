-- Accepted sales lines of each file's earliest delivery.
WITH a AS @delivered_sales_lines@
SELECT file_name, line_no, delivered_at, sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt,
       sls_due_dt, sls_sales, sls_quantity, sls_price
FROM a
WHERE accepted AND delivered_at = (SELECT min(delivered_at) FROM extract_lines e WHERE e.file_name = a.file_name)
