-- uses: trade_versions
SELECT * EXCLUDE (version_no, superseded_at, days_late, signed_usd)
FROM trade_versions
WHERE superseded_at IS NULL AND status IS NOT NULL
