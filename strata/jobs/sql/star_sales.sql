-- Star: fact rows widened with customer and product attributes via the surrogate keys.
WITH f AS @fact_sales@, c AS @dim_customers@, p AS @dim_products@
SELECT
  f.order_number, f.order_date, f.sales_amount, f.quantity, f.price,
  c.customer_id, c.customer_number, c.country, c.gender,
  p.product_number, p.product_name, p.category, p.subcategory, p.product_line
FROM f
LEFT JOIN c ON f.customer_key = c.customer_key
LEFT JOIN p ON f.product_key = p.product_key
