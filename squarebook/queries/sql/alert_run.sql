-- uses: position_limit_alerts, carry_forward_alerts, stale_position_alerts
WITH trade_lists AS (
    SELECT currency, snapshot_date,
           string_agg(format('{{"trade_ref":{},"trade_date":"{}","side":{},"usd_equivalent":{}}}',
                             to_json(trade_ref), trade_date, coalesce(to_json(side), 'null'),
                             coalesce(usd_equivalent::TEXT, 'null')), ',' ORDER BY trade_rank) AS trades
    FROM limit_breach_context WHERE trade_rank > 0 GROUP BY ALL
)
SELECT TIMESTAMP '2025-06-30 23:00:00' AS triggered_at, alert_type, currency, event_date,
       format('{{"currency":{},{}}}', to_json(currency), members) AS payload
FROM (SELECT 'position_limit_breach', currency, snapshot_date,
             format('"snapshot_date":"{}","current_position":{},"breach_amount":{},"last_3_trades":[{}]',
                    snapshot_date, current_position::TEXT, breach_amount::TEXT, coalesce(trades, ''))
      FROM position_limit_alerts LEFT JOIN trade_lists USING (currency, snapshot_date)
      UNION ALL
      SELECT 'carry_forward_break', currency, break_date,
             format('"break_date":"{}","opening_today":{},"closing_yesterday":{},"break_amount":{}',
                    break_date, opening_today::TEXT, closing_yesterday::TEXT, break_amount::TEXT)
      FROM carry_forward_alerts
      UNION ALL
      SELECT 'stale_position', currency, streak_end,
             format('"streak_length":{},"streak_start":"{}","streak_end":"{}"', streak_length, streak_start, streak_end)
      FROM stale_position_alerts) alerts(alert_type, currency, event_date, members)
