-- Per normalised product number: orders, customers, sales, quantity, first and last sale, average price.
SELECT min(product_number) AS product_number, min(category) AS category, count(DISTINCT order_number) AS orders,
       count(DISTINCT customer_id) AS customers, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, min(order_date) AS first_sale, max(order_date) AS last_sale,
       avg(price) AS avg_price
FROM @star_sales@
WHERE product_number IS NOT NULL
GROUP BY upper(rtrim(product_number, ' '))
