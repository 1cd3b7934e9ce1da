-- Customers occurring more than once after the three-way source match.
SELECT cst_id, count(*) AS row_count FROM @match_customer_sources@ GROUP BY cst_id HAVING count(*) > 1
