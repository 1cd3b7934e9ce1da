-- Customer dimension: silver customers left-joined to demographics and locations on
-- the normalised key, gender falling back to the ERP, numbered 1..N by customer id
-- (ties broken on the remaining output columns).
WITH c AS @silver_customers@, d AS @silver_demographics@, l AS @silver_locations@,
joined AS (
  SELECT c.*, d.bdate, d.gen, l.cntry,
         CASE WHEN upper(rtrim(c.cst_gndr, ' ')) <> 'N/A' THEN c.cst_gndr
              ELSE coalesce(d.gen, 'n/a') END AS gender
  FROM c
  LEFT JOIN d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
  LEFT JOIN l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
)
SELECT
  CAST(row_number() OVER (ORDER BY cst_id NULLS FIRST, cst_key NULLS FIRST, cntry NULLS FIRST,
       bdate NULLS FIRST, gender NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST) AS BIGINT) AS customer_key,
  cst_id AS customer_id,
  cst_key AS customer_number,
  cst_firstname AS first_name,
  cst_lastname AS last_name,
  cntry AS country,
  cst_marital_status AS marital_status,
  gender,
  bdate AS birthdate,
  cst_create_date AS create_date
FROM joined
