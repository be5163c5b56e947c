-- uses: nop_reconciliation
SELECT currency, snapshot_date AS break_date, computed_closing AS expected_position,
       snapshot_closing AS actual_snapshot_position, divergence_usd AS divergence_amount,
       (SELECT count(*) FROM nop_reconciliation l WHERE l.currency = b.currency AND l.snapshot_date >= b.snapshot_date)
           AS days_affected
FROM nop_reconciliation b
