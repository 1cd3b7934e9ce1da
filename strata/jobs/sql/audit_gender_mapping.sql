-- Each raw ERP gender spelling group with its standardised value.
SELECT raw_value,
       CASE WHEN upper(trim(raw_value, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(raw_value, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END AS cleaned
FROM (SELECT min(gen) AS raw_value FROM erp_cust_az12 GROUP BY upper(rtrim(gen, ' ')))
