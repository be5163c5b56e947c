-- uses: confirmed_trades, daily_trade_flows, late_trade_impact, computed_nop, reconciliation_summary
SELECT model, row_count, coalesce(total, 0) AS control_total
FROM (SELECT 'staged_trades', count(*), sum(usd_equivalent) FROM staged_trades
      UNION ALL SELECT 'staged_snapshot', count(*), sum(closing_position_usd) FROM daily_nop_snapshot
      UNION ALL SELECT 'deduped_trades', count(*), sum(usd_equivalent) FROM deduped_trades
      UNION ALL SELECT 'confirmed_trades', count(*), sum(usd_equivalent) FROM confirmed_trades
      UNION ALL SELECT 'daily_trade_flows', count(*), sum(net_buys_usd) FROM daily_trade_flows
      UNION ALL SELECT 'late_trade_impact', count(*), sum(net_nop_impact_usd) FROM late_trade_impact
      UNION ALL SELECT 'computed_nop', count(*), sum(closing_position_usd) FROM computed_nop
      UNION ALL SELECT 'nop_reconciliation', count(*), sum(divergence_usd) FROM nop_reconciliation
      UNION ALL SELECT 'reconciliation_summary', count(*), sum(divergence_amount) FROM reconciliation_summary
      UNION ALL SELECT 'integrity_check', count(*), sum(d.opening_position_usd - p.closing_position_usd)
                FROM computed_nop d JOIN computed_nop p
                    ON p.currency = d.currency AND p.snapshot_date = d.snapshot_date - 1
                WHERE d.opening_position_usd <> p.closing_position_usd) figures(model, row_count, total)
