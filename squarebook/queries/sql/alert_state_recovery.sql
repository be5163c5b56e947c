SELECT alert_type, currency, max(stored) AS state_before, max(triggered_at) AS last_logged_at,
       max(coalesce(stored, triggered_at)) AS last_triggered_at,
       CASE WHEN state_before IS NULL THEN 'missing_state' WHEN last_logged_at IS NULL THEN 'no_events'
            WHEN state_before = last_logged_at THEN 'in_step' WHEN state_before < last_logged_at THEN 'behind'
            ELSE 'ahead' END AS finding
FROM (SELECT alert_type, currency, last_triggered_at AS stored FROM alert_state
      UNION ALL BY NAME SELECT * FROM alert_events)
GROUP BY alert_type, currency
