SELECT currency, count(*) AS day_count, count(*) FILTER (closing_position_usd > 2000000) AS long_days,
       count(*) FILTER (closing_position_usd < -1500000) AS short_days, max(closing_position_usd) AS max_closing_usd,
       min(closing_position_usd) AS min_closing_usd, count(*) FILTER (confirmed_trade_count = 0) AS stale_days
FROM daily_nop_snapshot
GROUP BY ALL
