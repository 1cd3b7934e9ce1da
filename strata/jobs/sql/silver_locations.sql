-- Silver locations: hyphens removed from the id, known country spellings mapped,
-- anything else passed through as given.
SELECT
  replace(cid, '-', '') AS cid,
  CASE WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'Germany'
       WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
       ELSE cntry END AS cntry,
  TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_loc_a101
