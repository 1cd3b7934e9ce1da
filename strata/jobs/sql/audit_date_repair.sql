-- Raw integer sales dates that silver turns into NULL, per column and reason.
WITH cells AS (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS raw FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details
), r AS (
  SELECT column_name, raw,
         CASE WHEN raw IS NULL THEN 'null' WHEN raw = 0 THEN 'zero'
              WHEN length(CAST(raw AS VARCHAR)) <> 8 THEN 'bad_length'
              WHEN try_strptime(CAST(raw AS VARCHAR), '%Y%m%d') IS NULL THEN 'not_a_date' END AS reason
  FROM cells
)
SELECT column_name, reason, count(*) AS rows, min(raw) AS example FROM r WHERE reason IS NOT NULL GROUP BY column_name, reason
