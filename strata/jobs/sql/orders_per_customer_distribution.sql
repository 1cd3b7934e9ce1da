-- Number of customers with each number of distinct orders.
SELECT orders_per_customer, count(*) AS customers
FROM (SELECT sls_cust_id, count(DISTINCT sls_ord_num) AS orders_per_customer FROM crm_sales_details
      WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id)
GROUP BY orders_per_customer
