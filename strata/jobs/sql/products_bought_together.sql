-- Product pairs that share two or more orders, with the lift over chance.
WITH bought AS (
  SELECT DISTINCT sls_ord_num AS ord, upper(rtrim(sls_prd_key, ' ')) AS product
  FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
), n AS (SELECT product, count(*) AS orders FROM bought GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together
  FROM bought a JOIN bought b ON a.ord = b.ord AND a.product < b.product
  GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT product_a, product_b, orders_together, x.orders AS orders_a, y.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT ord) FROM bought)
         / (CAST(x.orders AS DOUBLE) * y.orders) AS lift
FROM pairs JOIN n x ON x.product = product_a JOIN n y ON y.product = product_b
