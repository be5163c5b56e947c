WITH RECURSIVE allowed AS (
    SELECT alert_type, currency, min(triggered_at) AS fired_at FROM alert_events GROUP BY ALL
    UNION ALL
    SELECT alert_type, currency, min(triggered_at)
    FROM allowed JOIN alert_events USING (alert_type, currency)
    WHERE triggered_at >= fired_at + INTERVAL 30 MINUTE
    GROUP BY ALL
)
SELECT e.alert_type, e.currency, triggered_at, fired_at AS blocked_by,
       (epoch_us(triggered_at) - epoch_us(fired_at)) // 1000000 AS seconds_since
FROM alert_events e ASOF JOIN allowed a
    ON a.alert_type = e.alert_type AND a.currency = e.currency AND triggered_at >= fired_at
WHERE triggered_at <> fired_at
