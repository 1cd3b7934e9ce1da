-- Each normalised category's share of total sales.
WITH t AS (
  SELECT min(category) AS category, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
  FROM @star_sales@ GROUP BY upper(rtrim(category, ' '))
)
SELECT category, total_sales, CAST(total_sales AS DOUBLE) / nullif(sum(total_sales) OVER (), 0) AS share FROM t
