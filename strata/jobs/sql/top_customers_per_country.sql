-- The ten customers with the largest sales in each country, ties included.
WITH t AS (
  SELECT upper(rtrim(country, ' ')) AS c, min(country) AS country, customer_id,
         CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
  FROM @star_sales@ WHERE customer_id IS NOT NULL
  GROUP BY upper(rtrim(country, ' ')), customer_id
), r AS (
  SELECT country, customer_id, total_sales, CAST(rank() OVER (PARTITION BY c ORDER BY total_sales DESC) AS INTEGER) AS rank FROM t
)
SELECT * FROM r WHERE rank <= 10
