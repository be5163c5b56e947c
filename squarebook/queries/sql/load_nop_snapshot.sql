-- uses: checked_snapshot_records
SELECT DISTINCT ON (snapshot_date, currency) * EXCLUDE (file_name, line_no, delivered_on, line, reason)
FROM checked_snapshot_records
WHERE reason IS NULL
ORDER BY delivered_on DESC, file_name DESC, line_no DESC
