-- uses: checked_snapshot_records
SELECT file_name, line_no, reason, line FROM checked_snapshot_records WHERE reason IS NOT NULL
