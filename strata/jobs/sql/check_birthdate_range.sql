-- Raw birthdates before 1991-01-01 or after the run date 2025-01-01.
SELECT cid, bdate, CASE WHEN bdate < DATE '1991-01-01' THEN 'too_old' ELSE 'future' END AS side
FROM erp_cust_az12
WHERE bdate < DATE '1991-01-01' OR bdate > DATE '2025-01-01'
