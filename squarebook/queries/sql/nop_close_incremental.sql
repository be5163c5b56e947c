-- uses: merged_deliveries, checked_snapshot_records
WITH runs AS (
    SELECT delivered_on AS run_date FROM blotter_csv_lines UNION SELECT delivered_on FROM snapshot_csv_lines
), run_trades AS (
    SELECT DISTINCT ON (run_date, trade_ref) *
    FROM runs JOIN merged_deliveries ON run_on <= run_date ORDER BY run_on DESC
), run_snapshots AS (
    SELECT DISTINCT ON (run_date, snapshot_date, currency) *
    FROM runs JOIN checked_snapshot_records ON delivered_on <= run_date AND reason IS NULL
    ORDER BY delivered_on DESC, file_name DESC, line_no DESC
), moves AS (
    SELECT run_date, trade_date AS snapshot_date, currency, true AS is_trading_day,
           sum(usd_equivalent * CASE side WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 END) AS moved
    FROM run_trades GROUP BY run_date, trade_date, currency
), stated AS (
    SELECT run_date, snapshot_date, currency, closing_position_usd AS reported,
           first_value(opening_position_usd) OVER history + sum(coalesce(moved, 0)) OVER history AS closing
    FROM run_snapshots LEFT JOIN moves USING (run_date, snapshot_date, currency, is_trading_day)
    WINDOW history AS (PARTITION BY run_date, currency ORDER BY snapshot_date)
)
SELECT DISTINCT ON (s.run_date, s.currency) s.run_date, s.currency, s.snapshot_date, s.closing AS closing_position_usd,
       s.reported AS snapshot_closing, s.closing - s.reported AS divergence_usd,
       (SELECT count(*) FROM run_trades t WHERE t.run_date = s.run_date AND t.currency = s.currency) AS trade_count,
       count(*) FILTER (s.closing <> s.reported) OVER one_close AS break_count,
       count(before.run_date) FILTER (before.closing IS DISTINCT FROM s.closing) OVER one_close AS restated_days
FROM stated s ASOF LEFT JOIN stated before
  ON s.snapshot_date = before.snapshot_date AND s.currency = before.currency AND s.run_date > before.run_date
WINDOW one_close AS (PARTITION BY s.run_date, s.currency)
ORDER BY s.snapshot_date DESC
