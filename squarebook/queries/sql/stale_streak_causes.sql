-- uses: reported_idle_days, booked_trades
SELECT d.currency, min(snapshot_date) AS streak_start, max(snapshot_date) AS streak_end,
       count(DISTINCT snapshot_date) AS streak_length, count(trade_ref) AS hidden_trades,
       count(*) FILTER (days_late > 3) AS late_trades, coalesce(sum(signed_usd), 0) AS hidden_usd,
       CASE WHEN hidden_trades = 0 THEN 'no_trading' WHEN hidden_trades = late_trades THEN 'late_trades'
            ELSE 'missed_trades' END AS cause
FROM reported_idle_days d LEFT JOIN booked_trades t ON t.currency = d.currency AND trade_date = snapshot_date
GROUP BY d.currency, island
HAVING streak_length >= 5
