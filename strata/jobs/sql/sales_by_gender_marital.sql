-- Sales and customers by normalised gender and marital status.
SELECT min(gender) AS gender, min(marital_status) AS marital_status, count(DISTINCT customer_id) AS customers,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(*) AS lines
FROM @star_with_customer@
GROUP BY upper(rtrim(gender, ' ')), upper(rtrim(marital_status, ' '))
