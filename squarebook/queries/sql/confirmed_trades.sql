-- uses: deduped_trades
SELECT trade_ref, trade_date, currency, side, amount_local, rate, status, usd_equivalent, ingested_at
FROM deduped_trades
WHERE status = 'confirmed'
