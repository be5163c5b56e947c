-- uses: calendar_flows, snapshot_chain_breaks
WITH RECURSIVE runs(run_at) AS (
    FROM generate_series(TIMESTAMP '2025-06-30', TIMESTAMP '2025-06-30 23:00:00', INTERVAL 5 MINUTE)
), seen_flows AS (
    SELECT run_at, trade_date AS snapshot_date, currency, count(*) AS seen_trades, sum(signed_usd) AS moved
    FROM runs JOIN trade_versions ON ingested_at <= run_at AND run_at < coalesce(superseded_at, 'infinity')
    WHERE status = 'confirmed'
    GROUP BY ALL
), seen_days AS (
    SELECT * FROM (FROM runs JOIN calendar_flows ON snapshot_date <= run_at)
    LEFT JOIN seen_flows USING (run_at, snapshot_date, currency)
), findings(run_at, alert_type, currency, event_date, measure) AS MATERIALIZED (
    SELECT run_at, 'position_limit_breach', currency, last_day, closing - least(greatest(closing, -1500000), 2000000)
    FROM (SELECT run_at, currency, max(snapshot_date) AS last_day,
                 any_value(seed) + coalesce(sum(moved) FILTER (is_trading_day), 0) AS closing
          FROM seen_days GROUP BY ALL)
    WHERE last_day = '2025-06-30' AND closing NOT BETWEEN -1500000 AND 2000000
    UNION ALL
    SELECT run_at, 'carry_forward_break', currency, max(snapshot_date), arg_max(break_amount, snapshot_date)
    FROM runs JOIN snapshot_chain_breaks ON gap_days = 1
    GROUP BY run_at, currency
    UNION ALL
    SELECT run_at, 'stale_position', currency, max(snapshot_date), count(*)
    FROM (SELECT *, day_no - row_number() OVER (PARTITION BY run_at, currency ORDER BY day_no) AS island
          FROM seen_days WHERE seen_trades IS NULL AND snapshot_date >= '2025-06-15')
    GROUP BY run_at, currency, island
    HAVING count(*) >= 5
    QUALIFY island = max(island) OVER (PARTITION BY run_at, currency)
), firings AS (
    SELECT alert_type, currency, min(run_at) AS run_at FROM findings GROUP BY ALL
    UNION ALL
    SELECT alert_type, currency, min(findings.run_at)
    FROM firings JOIN findings USING (alert_type, currency)
    WHERE findings.run_at >= firings.run_at + INTERVAL 30 MINUTE
    GROUP BY alert_type, currency
)
SELECT run_at AS triggered_at, alert_type, currency, event_date, measure
FROM firings JOIN findings USING (run_at, alert_type, currency)
