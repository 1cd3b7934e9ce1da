-- Current products whose category id matches no ERP category.
WITH p AS @silver_products@, k AS @silver_categories@
SELECT prd_id, cat_id, prd_key FROM p
WHERE prd_end_dt IS NULL
  AND NOT EXISTS (SELECT 1 FROM k WHERE upper(rtrim(k.id, ' ')) = upper(rtrim(p.cat_id, ' ')))
