SELECT * FROM alert_state WHERE last_triggered_at > TIMESTAMP '2025-06-30 22:30:00'
