-- The twenty customers with the largest repaired sales, with their cumulative share.
WITH s AS @silver_sales@,
t AS (SELECT sls_cust_id, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales FROM s
      WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id),
g AS (SELECT CAST(sum(sls_sales) AS DOUBLE) AS grand FROM s),
r AS (SELECT t.*, CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS rank, total_sales / g.grand AS share
      FROM t, g)
SELECT sls_cust_id, total_sales, rank, share,
       sum(share) OVER (ORDER BY total_sales DESC, sls_cust_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM r WHERE rank <= 20
