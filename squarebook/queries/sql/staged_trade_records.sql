-- uses: checked_trade_records
SELECT * REPLACE (try_cast(round(amount_local / rate, 2) AS DECIMAL(18, 2)) AS usd_equivalent)
FROM checked_trade_records
WHERE reason IS NULL
