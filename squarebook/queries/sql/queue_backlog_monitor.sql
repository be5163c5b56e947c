SELECT checked_at, count(*) AS waiting_messages, epoch_us(checked_at) - epoch_us(min(publish_time)) AS oldest_age_us,
       oldest_age_us > 60000000 AS sla_breached
FROM generate_series(TIMESTAMP '2025-03-01', TIMESTAMP '2025-06-30 23:00:00', INTERVAL 5 MINUTE) checks(checked_at)
JOIN (SELECT DISTINCT * FROM trade_messages)
    ON publish_time <= checked_at AND coalesce(acked_at, 'infinity') > checked_at
GROUP BY checked_at
