-- uses: chained_positions, cooling_alerts
WITH histories AS (
    SELECT currency, list_sort(list(closing_position_usd)) AS closings, count(*) AS n
    FROM chained_positions
    WHERE snapshot_date < '2025-06-30' AND is_trading_day AND closing_position_usd IS NOT NULL
    GROUP BY currency
    HAVING n >= 20
)
SELECT currency, snapshot_date, closing_position_usd AS current_position,
       current_position - least(greatest(current_position, short_limit_usd), long_limit_usd) AS breach_amount,
       short_limit_usd, long_limit_usd,
       (SELECT coalesce(array_to_string(list(trade_ref ORDER BY trade_date DESC, ingested_at DESC, trade_ref DESC)[:3],
                                        ','), '')
        FROM booked_trades t WHERE t.currency = p.currency AND trade_date <= snapshot_date) AS last_trade_refs
FROM (SELECT *, coalesce(closings[(n + 99) // 100], -1500000) AS short_limit_usd,
             coalesce(closings[(99 * n + 99) // 100], 2000000) AS long_limit_usd
      FROM chained_positions LEFT JOIN histories USING (currency)) p
WHERE snapshot_date = '2025-06-30' AND breach_amount <> 0
  AND currency NOT IN (SELECT currency FROM cooling_alerts WHERE alert_type = 'own_limit_breach')
