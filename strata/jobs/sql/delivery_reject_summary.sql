-- Per delivered file and delivery time: data, accepted and rejected lines, limit and repeats.
WITH lines AS (
  SELECT file_name, delivered_at, 'sales_details' AS feed, accepted FROM @delivered_sales_lines@
  UNION ALL
  SELECT file_name, delivered_at, 'cust_info', accepted FROM @delivered_customer_lines@
), d AS (
  SELECT DISTINCT file_name, delivered_at,
         CASE WHEN starts_with(file_name, 'source_crm/sales_details_') THEN 'sales_details'
              WHEN starts_with(file_name, 'source_crm/cust_info_') THEN 'cust_info' END AS feed
  FROM extract_lines
), c AS (
  SELECT file_name, delivered_at, count(*) AS data_lines, count(*) FILTER (WHERE accepted) AS accepted
  FROM lines GROUP BY 1, 2
)
SELECT d.file_name, d.delivered_at, d.feed, coalesce(c.data_lines, 0) AS data_lines, coalesce(c.accepted, 0) AS accepted,
       coalesce(c.data_lines, 0) - coalesce(c.accepted, 0) AS rejected,
       coalesce(c.data_lines, 0) - coalesce(c.accepted, 0) > 10 AS over_limit,
       d.delivered_at > min(d.delivered_at) OVER (PARTITION BY d.file_name) AS repeated
FROM d LEFT JOIN c USING (file_name, delivered_at)
WHERE d.feed IS NOT NULL
