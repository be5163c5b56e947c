-- uses: confirmed_trades, daily_trade_flows, nop_reconciliation
SELECT *, failures = 0 AS passed
FROM (SELECT 'staged_trades', 'trade_ref', 'not_null', count(*) FROM staged_trades WHERE trade_ref IS NULL
      UNION ALL SELECT 'staged_trades', 'trade_date', 'not_null', count(*) FROM staged_trades WHERE trade_date IS NULL
      UNION ALL SELECT 'staged_trades', 'ingested_at', 'not_null', count(*) FROM staged_trades WHERE ingested_at IS NULL
      UNION ALL SELECT 'staged_snapshot', 'snapshot_date', 'not_null', count(*)
                FROM daily_nop_snapshot WHERE snapshot_date IS NULL
      UNION ALL SELECT 'staged_snapshot', 'currency', 'not_null', count(*) FROM daily_nop_snapshot
                WHERE currency IS NULL
      UNION ALL SELECT 'staged_snapshot', 'closing_position_usd', 'not_null', count(*)
                FROM daily_nop_snapshot WHERE closing_position_usd IS NULL
      UNION ALL SELECT 'deduped_trades', 'trade_ref', 'not_null', count(*) FROM deduped_trades WHERE trade_ref IS NULL
      UNION ALL SELECT 'confirmed_trades', 'trade_ref', 'not_null', count(*) FROM confirmed_trades
                WHERE trade_ref IS NULL
      UNION ALL SELECT 'confirmed_trades', 'trade_date', 'not_null', count(*) FROM confirmed_trades
                WHERE trade_date IS NULL
      UNION ALL SELECT 'daily_trade_flows', 'trade_date', 'not_null', count(*) FROM daily_trade_flows
                WHERE trade_date IS NULL
      UNION ALL SELECT 'nop_reconciliation', 'divergence_usd', 'not_null', count(*)
                FROM nop_reconciliation WHERE divergence_usd IS NULL
      UNION ALL SELECT 'deduped_trades', 'trade_ref', 'unique', count(*)
                FROM (SELECT trade_ref FROM deduped_trades GROUP BY ALL HAVING count(trade_ref) > 1)
      UNION ALL SELECT 'confirmed_trades', 'trade_ref', 'unique', count(*)
                FROM (SELECT trade_ref FROM confirmed_trades GROUP BY ALL HAVING count(trade_ref) > 1)
      UNION ALL SELECT 'deduped_trades', 'status', 'accepted_values', count(*)
                FROM deduped_trades WHERE status NOT IN ('confirmed', 'pending', 'reversed')
      UNION ALL SELECT 'confirmed_trades', 'status', 'accepted_values', count(*)
                FROM confirmed_trades WHERE status <> 'confirmed') tests(model, column_name, test, failures)
