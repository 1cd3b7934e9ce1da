-- Each raw ERP country spelling group with its standardised value and row count.
SELECT raw_value,
       CASE WHEN upper(trim(raw_value, ' ')) IN ('DE', 'GERMANY') THEN 'Germany'
            WHEN upper(trim(raw_value, ' ')) IN ('US', 'USA') THEN 'United States' ELSE raw_value END AS cleaned,
       row_count
FROM (SELECT min(cntry) AS raw_value, count(*) AS row_count FROM erp_loc_a101 GROUP BY upper(rtrim(cntry, ' ')))
