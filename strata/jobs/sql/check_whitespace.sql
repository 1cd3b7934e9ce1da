-- Raw values with a leading or trailing U+0020 space, with their row counts.
SELECT table_name, column_name, value, count(*) AS row_count
FROM @checked_text_values@
WHERE value IS NOT NULL AND value <> trim(value, ' ')
GROUP BY table_name, column_name, value
