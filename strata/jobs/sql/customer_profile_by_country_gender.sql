-- Customer dimension rows and distinct customers by normalised country and gender.
SELECT min(country) AS country, min(gender) AS gender, count(*) AS dim_rows, count(DISTINCT customer_id) AS customers
FROM @dim_customers@
GROUP BY upper(rtrim(country, ' ')), upper(rtrim(gender, ' '))
