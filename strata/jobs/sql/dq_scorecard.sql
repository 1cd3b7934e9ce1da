-- Violations per data-quality check.
SELECT check_name, violations, violations = 0 AS passed FROM (
SELECT 'check_customer_ids' AS check_name, (SELECT count(*) FROM @check_customer_ids@) AS violations
UNION ALL
SELECT 'check_product_ids' AS check_name, (SELECT count(*) FROM @check_product_ids@) AS violations
UNION ALL
SELECT 'check_whitespace' AS check_name, (SELECT count(*) FROM @check_whitespace@) AS violations
UNION ALL
SELECT 'check_missing_cost' AS check_name, (SELECT count(*) FROM @check_missing_cost@) AS violations
UNION ALL
SELECT 'check_birthdate_range' AS check_name, (SELECT count(*) FROM @check_birthdate_range@) AS violations
UNION ALL
SELECT 'check_string_length' AS check_name, (SELECT count(*) FROM @check_string_length@) AS violations
UNION ALL
SELECT 'check_customer_join_fanout' AS check_name, (SELECT count(*) FROM @check_customer_join_fanout@) AS violations
UNION ALL
SELECT 'check_single_current_product' AS check_name, (SELECT count(*) FROM @check_single_current_product@) AS violations
UNION ALL
SELECT 'check_fact_foreign_keys' AS check_name, (SELECT count(*) FROM @check_fact_foreign_keys@) AS violations
UNION ALL
SELECT 'check_date_order' AS check_name, (SELECT count(*) FROM @check_date_order@) AS violations
UNION ALL
SELECT 'check_sales_consistency' AS check_name, (SELECT count(*) FROM @check_sales_consistency@) AS violations
UNION ALL
SELECT 'check_overlapping_versions' AS check_name, (SELECT count(*) FROM @check_overlapping_versions@) AS violations
UNION ALL
SELECT 'find_repeated_sales_lines' AS check_name, (SELECT count(*) FROM @find_repeated_sales_lines@) AS violations
)
