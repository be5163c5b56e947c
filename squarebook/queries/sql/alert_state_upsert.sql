-- uses: alert_run
SELECT alert_type, currency, triggered_at AS last_triggered_at,
       if(s.last_triggered_at IS NULL, 'inserted', 'updated') AS action
FROM alert_run LEFT JOIN alert_state s USING (alert_type, currency)
UNION ALL
SELECT alert_type, currency, last_triggered_at, 'kept' FROM alert_state ANTI JOIN alert_run USING (alert_type, currency)
