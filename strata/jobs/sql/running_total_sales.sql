-- Monthly sales with a running total that restarts each year, and the average unit price.
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
         avg(price) AS avg_price
  FROM @fact_sales@ WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT month, total_sales,
       CAST(sum(coalesce(total_sales, 0)) OVER (PARTITION BY year(month) ORDER BY month) AS BIGINT) AS running_total,
       avg_price
FROM m
