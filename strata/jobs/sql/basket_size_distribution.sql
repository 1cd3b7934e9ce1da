-- Number of orders with each number of lines.
SELECT lines_per_order, count(*) AS orders
FROM (SELECT sls_ord_num, count(*) AS lines_per_order FROM crm_sales_details GROUP BY sls_ord_num)
GROUP BY lines_per_order
