-- uses: calendar_flows
SELECT currency, min(snapshot_date) AS streak_start, max(snapshot_date) AS streak_end, count(*) AS streak_length,
       count(*) FILTER (is_trading_day) AS trading_days
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY currency ORDER BY day_no) AS island
      FROM calendar_flows WHERE confirmed_trade_count = 0)
GROUP BY currency, island
