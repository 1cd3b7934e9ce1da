-- Sales, quantity, orders, customers and lines per order month.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_id) AS customers, count(*) AS lines
FROM @star_sales@
WHERE order_date IS NOT NULL
GROUP BY 1
