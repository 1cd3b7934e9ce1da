-- The five best-selling products of each category, ties included.
WITH t AS (
  SELECT upper(rtrim(category, ' ')) AS c, min(category) AS category, min(product_number) AS product_number,
         CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
  FROM @star_sales@ WHERE product_number IS NOT NULL
  GROUP BY upper(rtrim(category, ' ')), upper(rtrim(product_number, ' '))
), r AS (
  SELECT category, product_number, total_sales, CAST(rank() OVER (PARTITION BY c ORDER BY total_sales DESC) AS INTEGER) AS rank FROM t
)
SELECT * FROM r WHERE rank <= 5
