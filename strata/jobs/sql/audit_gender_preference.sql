-- For each (CRM, ERP) gender pair, the gender the customer dimension publishes.
SELECT crm_gender, erp_gender,
       CASE WHEN upper(rtrim(crm_gender, ' ')) <> 'N/A' THEN crm_gender ELSE coalesce(erp_gender, 'n/a') END AS chosen
FROM (SELECT DISTINCT crm_gender, erp_gender FROM @profile_gender_conflicts@)
ORDER BY crm_gender NULLS FIRST, erp_gender NULLS FIRST
