-- Per order month and category: sales, cost and margin at the cost of the version valid on the order date.
WITH s AS (SELECT *, row_number() OVER () AS line FROM @silver_sales@), p AS @silver_products@,
v AS (
  SELECT s.*, p.cat_id, CAST(p.prd_cost AS BIGINT) AS unit_cost,
    row_number() OVER (PARTITION BY line ORDER BY p.prd_start_dt DESC NULLS LAST, p.prd_id DESC NULLS LAST,
                       p.prd_cost DESC NULLS LAST, p.cat_id DESC NULLS LAST) AS choice
  FROM s LEFT JOIN p ON upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' ')) AND p.prd_start_dt <= s.sls_order_dt
)
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, cat_id AS category_id, count(*) AS lines,
  CAST(sum(sls_sales) AS BIGINT) AS sales, CAST(sum(sls_quantity * unit_cost) AS BIGINT) AS cost,
  CAST(sum(sls_sales - sls_quantity * unit_cost) AS BIGINT) AS margin
FROM v WHERE choice = 1 GROUP BY ALL
