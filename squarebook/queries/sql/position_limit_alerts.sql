-- uses: limit_breach_context, cooling_alerts
SELECT currency, snapshot_date, closing_position_usd AS current_position, breach_amount,
       coalesce(string_agg(trade_ref, ',' ORDER BY trade_rank), '') AS last_trade_refs
FROM limit_breaches JOIN limit_breach_context USING (snapshot_date, currency, breach_amount)
WHERE snapshot_date = '2025-06-30'
  AND currency NOT IN (SELECT currency FROM cooling_alerts WHERE alert_type = 'position_limit_breach')
GROUP BY ALL
