-- Product numbers with more than one current row after the category join.
WITH p AS @silver_products@, k AS @silver_categories@
SELECT min(p.prd_key) AS product_number, count(*) AS current_rows
FROM p LEFT JOIN k ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(k.id, ' '))
WHERE p.prd_end_dt IS NULL
GROUP BY upper(rtrim(p.prd_key, ' '))
HAVING count(*) > 1
