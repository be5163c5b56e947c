-- uses: position_limit_alerts, carry_forward_alerts, stale_position_alerts
-- The texts are the desk's chat messages, word for word.
WITH trade_lists AS (
    SELECT currency, snapshot_date,
           string_agg(format(e'\n- `{}` — {} `{}` USD (ref `{}`)', trade_date, coalesce(side, 'null'),
                             coalesce(usd_equivalent::TEXT, 'null'), trade_ref), '' ORDER BY trade_rank) AS trades
    FROM limit_breach_context WHERE trade_rank > 0 GROUP BY ALL
)
SELECT 'position_limit_breach' AS alert_type, currency,
       format(e'*🚨 POSITION LIMIT BREACH — {}*\nDate: {}\nCurrent NOP: `{} USD`\n\n{}', currency, snapshot_date,
              current_position::TEXT, coalesce('*Last 3 trades:*' || trades, '*No recent trades found.*')) AS message
FROM position_limit_alerts LEFT JOIN trade_lists USING (currency, snapshot_date)
UNION ALL
SELECT 'carry_forward_break', currency,
       format(e'*⚠️ CARRY-FORWARD BREAK — {}*\nDate: {}\nOpening today: `{}`\n'
              || e'Closing yesterday: `{}`\nBreak amount: `{}`',
              currency, break_date, opening_today::TEXT, closing_yesterday::TEXT, break_amount::TEXT)
FROM carry_forward_alerts
UNION ALL
SELECT 'stale_position', currency,
       format(e'*ℹ️ STALE POSITION — {}*\nNo confirmed trades for `{}` consecutive business days.\n'
              || e'Streak: `{}` → `{}`\nThe desk may be carrying a static open position.',
              currency, streak_length, streak_start, streak_end)
FROM stale_position_alerts
