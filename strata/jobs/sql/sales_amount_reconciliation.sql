-- Yearly sales in raw lines, repaired silver lines and the gold fact.
WITH s AS (
  SELECT CAST(year(CASE WHEN sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
                   ELSE CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END) AS INTEGER) AS year,
         sls_sales AS raw,
         CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                        OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                   THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) ELSE sls_sales END AS INTEGER) AS repaired
  FROM crm_sales_details
), y AS (
  SELECT year, CAST(coalesce(sum(raw), 0) AS BIGINT) AS bronze_sales, CAST(coalesce(sum(repaired), 0) AS BIGINT) AS silver_sales,
         count(*) FILTER (WHERE repaired IS DISTINCT FROM raw) AS repaired_lines, count(*) AS silver_lines
  FROM s GROUP BY year
), f AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS gold_sales, count(*) AS fact_lines
  FROM @fact_sales@ GROUP BY 1
)
SELECT y.year, y.bronze_sales, y.silver_sales, coalesce(f.gold_sales, 0) AS gold_sales, y.repaired_lines,
       coalesce(f.fact_lines, 0) - y.silver_lines AS fanout_lines
FROM y LEFT JOIN f ON y.year IS NOT DISTINCT FROM f.year
