-- Sales lines per order year, undated ones last, with the running number of lines.
WITH y AS (SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, count(*) AS lines, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS sales
           FROM @silver_sales@ GROUP BY 1)
SELECT order_year, lines, sales, CAST(sum(lines) OVER (ORDER BY order_year NULLS LAST) AS BIGINT) AS lines_after, CAST(0 AS BIGINT) AS unstamped
FROM y
