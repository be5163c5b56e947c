-- uses: merged_deliveries
SELECT DISTINCT ON (trade_ref) trade_ref, trade_date, currency, side, amount_local, rate, status, usd_equivalent,
       ingested_at
FROM merged_deliveries
ORDER BY run_on DESC
