-- Accepted customer lines of each file's earliest delivery.
WITH a AS @delivered_customer_lines@
SELECT file_name, line_no, delivered_at, cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status,
       cst_gndr, cst_create_date
FROM a
WHERE accepted AND delivered_at = (SELECT min(delivered_at) FROM extract_lines e WHERE e.file_name = a.file_name)
