-- uses: checked_trade_records
SELECT file_name, line_no, reason, line FROM checked_trade_records WHERE reason IS NOT NULL
