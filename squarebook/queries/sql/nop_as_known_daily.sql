-- uses: chained_positions
WITH counted AS (
    SELECT v.* FROM trade_versions v
    JOIN daily_nop_snapshot s ON s.currency = v.currency AND s.snapshot_date = v.trade_date
    WHERE s.is_trading_day AND v.status = 'confirmed'
)
SELECT snapshot_date, p.currency, seed + coalesce(sum(signed_usd), 0) AS known_closing,
       closing_position_usd AS final_closing, final_closing - known_closing AS restatement_usd
FROM chained_positions p
LEFT JOIN counted v ON v.currency = p.currency AND v.trade_date <= snapshot_date
    AND v.ingested_at::DATE <= snapshot_date
                   AND coalesce(v.superseded_at::DATE, 'infinity') > snapshot_date
GROUP BY snapshot_date, p.currency, seed, closing_position_usd
