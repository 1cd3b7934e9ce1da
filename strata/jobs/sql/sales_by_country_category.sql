-- Sales, quantity, orders and lines per normalised customer country and product category.
SELECT min(country) AS country, min(category) AS category,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS orders, count(*) AS lines
FROM @star_sales@
GROUP BY upper(rtrim(country, ' ')), upper(rtrim(category, ' '))
