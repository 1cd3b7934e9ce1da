-- The raw text cells the whitespace check looks at, one row per cell.
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, cst_lastname AS value FROM crm_cust_info
UNION ALL SELECT 'crm_cust_info', 'cst_key', cst_key FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
