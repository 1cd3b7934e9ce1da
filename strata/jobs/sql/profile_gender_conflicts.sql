-- Distinct (CRM, ERP) gender pairs of customers present in both, with counts, sorted.
WITH c AS @silver_customers@, d AS @silver_demographics@
SELECT c.cst_gndr AS crm_gender, d.gen AS erp_gender, count(*) AS pair_count
FROM c JOIN d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
GROUP BY c.cst_gndr, d.gen
ORDER BY crm_gender NULLS FIRST, erp_gender NULLS FIRST
