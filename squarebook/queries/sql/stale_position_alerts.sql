-- uses: calendar_flows, cooling_alerts
SELECT currency, count(*) AS streak_length, min(snapshot_date) AS streak_start, max(snapshot_date) AS streak_end
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY currency ORDER BY day_no) AS island
      FROM calendar_flows
      WHERE confirmed_trade_count = 0 AND snapshot_date BETWEEN '2025-06-15' AND '2025-06-30')
WHERE currency NOT IN (SELECT currency FROM cooling_alerts WHERE alert_type = 'stale_position')
GROUP BY currency, island
HAVING count(*) >= 5
QUALIFY island = max(island) OVER (PARTITION BY currency)
