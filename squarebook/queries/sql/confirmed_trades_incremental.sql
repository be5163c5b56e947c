-- uses: merge_run_sources
SELECT DISTINCT ON (trade_ref) trade_ref, trade_date, currency, side, amount_local, rate, status, usd_equivalent,
       ingested_at
FROM merge_run_sources s
WHERE coalesce(ingested_at + INTERVAL 7 DAY >= (SELECT max(ingested_at) FROM merge_run_sources WHERE run_no < s.run_no),
               true)
ORDER BY run_no DESC
