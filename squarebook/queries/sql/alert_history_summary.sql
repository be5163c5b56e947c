WITH measured AS (
    SELECT *, CASE alert_type WHEN 'position_limit_breach' THEN 'breach_amount'
                              WHEN 'carry_forward_break' THEN 'break_amount'
                              WHEN 'stale_position' THEN 'streak_length' END AS member,
           json_extract(if(json_valid(payload), payload, NULL), '$.' || member) AS figure,
           try_cast(figure::TEXT AS DECIMAL(18, 2)) AS measure
    FROM alert_events
)
SELECT alert_type, currency, count(*) AS alert_count, count(DISTINCT triggered_at::DATE) AS alert_days,
       min(triggered_at) AS first_at, max(triggered_at) AS last_at, max(abs(measure)) AS worst_value,
       count(*) - count(measure) AS without_measure
FROM measured
GROUP BY ALL
