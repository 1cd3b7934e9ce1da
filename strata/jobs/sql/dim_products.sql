-- Current-product dimension: open versions left-joined to categories on the normalised
-- id, numbered 1..N by start date then normalised product number (ties on the rest).
WITH p AS @silver_products@, k AS @silver_categories@,
joined AS (
  SELECT p.*, k.cat, k.subcat, k.maintenance
  FROM p LEFT JOIN k ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(k.id, ' '))
  WHERE p.prd_end_dt IS NULL
)
SELECT
  CAST(row_number() OVER (ORDER BY prd_start_dt NULLS FIRST, upper(rtrim(prd_key, ' ')) NULLS FIRST,
       prd_key NULLS FIRST, prd_id NULLS FIRST, cat_id NULLS FIRST, cat NULLS FIRST, subcat NULLS FIRST,
       maintenance NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST, prd_line NULLS FIRST) AS BIGINT) AS product_key,
  prd_id AS product_id,
  prd_key AS product_number,
  prd_nm AS product_name,
  cat_id AS category_id,
  cat AS category,
  subcat AS subcategory,
  maintenance,
  prd_cost AS cost,
  prd_line AS product_line,
  prd_start_dt AS start_date
FROM joined
