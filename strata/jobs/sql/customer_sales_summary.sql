-- Per customer: orders, lines, sales, quantity, first and last order, lifespan in months.
SELECT customer_id, min(customer_number) AS customer_number, count(DISTINCT order_number) AS orders, count(*) AS lines,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       min(order_date) AS first_order, max(order_date) AS last_order,
       CAST((year(max(order_date)) * 12 + month(max(order_date))) - (year(min(order_date)) * 12 + month(min(order_date))) AS INTEGER) AS lifespan_months
FROM @star_sales@
WHERE customer_id IS NOT NULL
GROUP BY customer_id
