-- Per year: buying customers, those with two or more orders, and their share.
WITH s AS @silver_sales@,
b AS (SELECT CAST(year(sls_order_dt) AS INTEGER) AS year, sls_cust_id, count(DISTINCT sls_ord_num) AS n
      FROM s WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1, 2)
SELECT year, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM b GROUP BY year
