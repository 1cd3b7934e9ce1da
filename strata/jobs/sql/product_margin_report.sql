-- Per current product: cost beside the average realised unit price and the margin.
WITH p AS @dim_products@, f AS @fact_sales@,
k AS (SELECT product_key, count(*) AS lines, avg(price) AS avg_price FROM f WHERE product_key IS NOT NULL GROUP BY product_key)
SELECT p.product_key, p.product_number, p.category, p.cost, coalesce(k.lines, 0) AS lines, k.avg_price,
       k.avg_price - p.cost AS margin
FROM p LEFT JOIN k USING (product_key)
