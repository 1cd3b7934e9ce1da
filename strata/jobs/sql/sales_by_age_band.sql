-- Sales and customers by age at the order date, in ten-year bands.
WITH a AS (
  SELECT *, year(order_date) - year(birthdate)
            - CASE WHEN month(order_date) > month(birthdate)
                     OR (month(order_date) = month(birthdate) AND day(order_date) >= day(birthdate)) THEN 0 ELSE 1 END AS age
  FROM @star_with_customer@
)
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, count(DISTINCT customer_id) AS customers,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(*) AS lines
FROM a GROUP BY 1
