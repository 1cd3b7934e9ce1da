-- Distinct raw gender and maintenance spellings, merged on upper-case without trailing spaces.
SELECT table_name, column_name, min(value) AS value, count(*) AS row_count
FROM (
  SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, cst_gndr AS value FROM crm_cust_info
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
)
GROUP BY table_name, column_name, upper(rtrim(value, ' '))
