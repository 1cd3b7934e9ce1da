-- Customers found in the CRM and in both ERP sources (inner joins on the normalised key).
WITH c AS @silver_customers@, d AS @silver_demographics@, l AS @silver_locations@
SELECT c.cst_id, c.cst_key, c.cst_gndr AS crm_gender, d.gen AS erp_gender, d.bdate, l.cntry
FROM c
JOIN d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
JOIN l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
