SELECT d.snapshot_date, d.currency, p.snapshot_date AS previous_date,
       (d.snapshot_date - p.snapshot_date)::INT AS gap_days,
       d.opening_position_usd, p.closing_position_usd AS previous_closing,
       d.opening_position_usd::DECIMAL(38, 2) - p.closing_position_usd AS break_amount
FROM daily_nop_snapshot d ASOF JOIN daily_nop_snapshot p
    ON p.currency = d.currency AND d.snapshot_date > p.snapshot_date
WHERE break_amount <> 0
