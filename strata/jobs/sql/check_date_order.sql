-- Silver sales lines ordered after their ship date or after their due date.
WITH s AS @silver_sales@
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt,
       CASE WHEN sls_order_dt > sls_ship_dt AND sls_order_dt > sls_due_dt THEN 'after_both'
            WHEN sls_order_dt > sls_ship_dt THEN 'after_ship' ELSE 'after_due' END AS problem
FROM s WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
