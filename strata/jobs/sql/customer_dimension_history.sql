-- Type-2 customer dimension: every customer version enriched from the ERP and numbered 1..N.
WITH v AS @customer_version_history@, d AS @silver_demographics@, l AS @silver_locations@,
j AS (
  SELECT v.*, d.bdate, l.cntry,
         CASE WHEN upper(rtrim(v.cst_gndr, ' ')) <> 'N/A' THEN v.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender
  FROM v
  LEFT JOIN d ON upper(rtrim(v.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
  LEFT JOIN l ON upper(rtrim(v.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
)
SELECT CAST(row_number() OVER (ORDER BY cst_id NULLS FIRST, version NULLS FIRST, cst_key NULLS FIRST, cntry NULLS FIRST,
            bdate NULLS FIRST, gender NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST) AS BIGINT) AS customer_version_key,
       cst_id AS customer_id, version, cst_key AS customer_number, cst_firstname AS first_name, cst_lastname AS last_name,
       cntry AS country, cst_marital_status AS marital_status, gender, bdate AS birthdate, valid_from, valid_to, is_current
FROM j
