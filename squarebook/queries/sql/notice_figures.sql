-- uses: alert_run, limit_alert_stream, queue_backlog_monitor
SELECT alert_type, currency, triggered_at,
       coalesce(payload ->> 'breach_amount', payload ->> 'break_amount',
                payload ->> 'streak_length')::DECIMAL(38, 2) AS measure
FROM alert_run
UNION ALL
SELECT 'live_limit_breach', currency, triggered_at, breach_amount FROM limit_alert_stream
UNION ALL
SELECT 'queue_backlog', NULL, checked_at, oldest_age_us // 1000000
FROM queue_backlog_monitor
WHERE sla_breached
  AND checked_at - INTERVAL 5 MINUTE NOT IN (SELECT checked_at FROM queue_backlog_monitor WHERE sla_breached)
