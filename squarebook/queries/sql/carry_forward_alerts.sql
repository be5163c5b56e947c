-- uses: snapshot_chain_breaks, cooling_alerts
SELECT DISTINCT ON (currency) currency, snapshot_date AS break_date, opening_position_usd AS opening_today,
       previous_closing AS closing_yesterday, break_amount
FROM snapshot_chain_breaks
WHERE gap_days = 1 AND currency NOT IN (SELECT currency FROM cooling_alerts WHERE alert_type = 'carry_forward_break')
ORDER BY snapshot_date DESC
