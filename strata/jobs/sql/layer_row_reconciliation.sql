-- Row counts per entity from bronze through silver to gold, with the rows dropped on the way.
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE cst_id IS NULL) AS null_id, count(DISTINCT cst_id) AS kept FROM crm_cust_info),
p AS (SELECT count(*) AS n, count(*) FILTER (WHERE prd_end_dt IS NOT NULL) AS closed FROM @silver_products@)
SELECT 'customers' AS entity, c.n AS bronze_rows, c.null_id AS dropped_null_key, c.n - c.null_id - c.kept AS dropped_duplicate,
       CAST(0 AS BIGINT) AS dropped_history, c.kept AS silver_rows, (SELECT count(*) FROM @dim_customers@) AS gold_rows
FROM c
UNION ALL
SELECT 'products', p.n, 0, 0, p.closed, p.n, (SELECT count(*) FROM @dim_products@) FROM p
UNION ALL
SELECT 'sales', (SELECT count(*) FROM crm_sales_details), 0, 0, 0, (SELECT count(*) FROM crm_sales_details),
       (SELECT count(*) FROM @fact_sales@)
