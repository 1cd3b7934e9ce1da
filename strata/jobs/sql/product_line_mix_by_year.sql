-- Each product line's sales and share of its year's sales.
WITH t AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, product_line, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
  FROM @star_sales@ WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT year, product_line, total_sales, CAST(total_sales AS DOUBLE) / nullif(sum(total_sales) OVER (PARTITION BY year), 0) AS share
FROM t
