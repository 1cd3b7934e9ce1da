-- Customers whose first dated order falls in each month.
SELECT CAST(date_trunc('month', first_order) AS DATE) AS month, count(*) AS new_customers
FROM (SELECT customer_id, min(order_date) AS first_order FROM @star_sales@
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id)
GROUP BY 1
