-- uses: classified_positions
SELECT * EXCLUDE (policy, day_no) FROM classified_positions WHERE policy = 'rolled' AND divergence_usd <> 0
UNION ALL BY NAME
SELECT d.snapshot_date, d.currency, d.computed_opening, d.computed_net_buys, d.computed_net_sells, d.computed_closing,
       d.computed_opening - p.closing_position_usd AS divergence_usd, 'integrity_chain_break' AS break_type
FROM classified_positions d JOIN rolled_positions p ON p.currency = d.currency AND p.day_no = d.day_no - 1
WHERE d.policy = 'rolled' AND d.computed_opening <> p.closing_position_usd
