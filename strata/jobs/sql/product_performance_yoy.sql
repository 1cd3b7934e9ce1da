-- Each product's yearly sales against its average year and its previous year.
WITH y AS (
  SELECT upper(rtrim(product_number, ' ')) AS p, CAST(year(order_date) AS INTEGER) AS year,
         min(product_number) AS spelling, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
  FROM @star_sales@
  WHERE product_number IS NOT NULL AND order_date IS NOT NULL
  GROUP BY 1, 2
), w AS (
  SELECT a.year, a.total_sales, min(a.spelling) OVER (PARTITION BY a.p) AS product_number,
         avg(a.total_sales) OVER (PARTITION BY a.p) AS avg_sales, b.total_sales AS prev_year_sales
  FROM y a LEFT JOIN y b ON a.p = b.p AND b.year = a.year - 1
)
SELECT product_number, year, total_sales, avg_sales, total_sales - avg_sales AS diff_from_avg, prev_year_sales,
       CASE WHEN prev_year_sales IS NULL THEN NULL WHEN total_sales > prev_year_sales THEN 'increase'
            WHEN total_sales < prev_year_sales THEN 'decrease' ELSE 'no change' END AS change
FROM w
