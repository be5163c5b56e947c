-- uses: merge_run_sources
SELECT trade_ref, kept.trade_date, kept.currency, kept.ingested_at AS kept_ingested_at, v.status AS current_status,
       v.ingested_at AS changed_at, kept.signed_usd AS overstated_usd
FROM (SELECT DISTINCT ON (trade_ref) * FROM merge_run_sources WHERE run_no < 4 ORDER BY run_no DESC) kept
JOIN trade_versions v USING (trade_ref)
WHERE v.superseded_at IS NULL AND v.status IS DISTINCT FROM 'confirmed'
