-- uses: queue_backlog_monitor
SELECT min(checked_at) AS first_check, max(checked_at) AS last_check, count(*) AS check_count,
       max(waiting_messages) AS peak_waiting_messages, max(oldest_age_us) AS peak_age_us,
       last_check = TIMESTAMP '2025-06-30 23:00:00' AS is_open
FROM (SELECT *, checked_at - row_number() OVER (ORDER BY checked_at) * INTERVAL 5 MINUTE AS island
      FROM queue_backlog_monitor WHERE sla_breached)
GROUP BY island
