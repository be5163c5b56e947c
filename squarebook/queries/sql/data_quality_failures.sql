-- uses: trade_versions
SELECT * FROM (
    SELECT trade_ref, ingested_at,
           unnest([if(trade_date IS NOT NULL, NULL, 'missing_trade_date'),
                   if(currency IN (SELECT currency FROM daily_nop_snapshot), NULL, 'unknown_currency'),
                   if(side IN ('BUY', 'SELL'), NULL, 'bad_side'),
                   if(status IS NOT NULL, NULL, 'missing_status'),
                   if(status IS NULL OR status IN ('confirmed', 'pending', 'reversed'), NULL, 'unknown_status'),
                   if(amount_local > 0, NULL, 'bad_amount'),
                   if(rate > 0 AND isfinite(rate), NULL, 'bad_rate')]) AS rule,
           superseded_at IS NULL AS is_current
    FROM trade_versions)
WHERE rule IS NOT NULL
