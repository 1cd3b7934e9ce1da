-- ERP demographic and location ids that match no CRM customer key.
WITH c AS @silver_customers@, d AS @silver_demographics@, l AS @silver_locations@
SELECT 'erp_cust_az12' AS source, cid, count(*) AS row_count FROM d
WHERE NOT EXISTS (SELECT 1 FROM c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' ')))
GROUP BY cid
UNION ALL
SELECT 'erp_loc_a101', cid, count(*) FROM l
WHERE NOT EXISTS (SELECT 1 FROM c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' ')))
GROUP BY cid
