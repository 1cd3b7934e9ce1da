-- Buying customers scored by the share of customers that does strictly worse.
WITH s AS @silver_sales@,
c AS (SELECT sls_cust_id AS customer_id, CAST(date_diff('day', max(sls_order_dt), DATE '2025-01-01') AS INTEGER) AS recency_days,
             count(DISTINCT sls_ord_num) AS orders, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales
      FROM s WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id),
r AS (SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1 AS older,
             rank() OVER (ORDER BY orders) - 1 AS fewer, rank() OVER (ORDER BY total_sales) - 1 AS smaller FROM c)
SELECT customer_id, recency_days, orders, total_sales, CAST(1 + 5 * older // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * fewer // n AS INTEGER) AS frequency_score, CAST(1 + 5 * smaller // n AS INTEGER) AS monetary_score
FROM r
