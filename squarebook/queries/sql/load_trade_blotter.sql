-- uses: checked_trade_records
SELECT * EXCLUDE (delivered_on, line, reason) FROM checked_trade_records WHERE reason IS NULL
