-- uses: staged_trade_records
WITH sources AS (
    SELECT * FROM (SELECT DISTINCT delivered_on AS run_on FROM blotter_csv_lines)
    JOIN staged_trade_records ON delivered_on <= run_on
    QUALIFY row_number() OVER (PARTITION BY run_on, trade_ref
                               ORDER BY ingested_at DESC, file_name DESC, line_no DESC) = 1
        AND status = 'confirmed'
)
SELECT * FROM sources s
WHERE coalesce(ingested_at + INTERVAL 7 DAY >= (SELECT max(ingested_at) FROM sources WHERE run_on < s.run_on), true)
