-- uses: trade_versions
SELECT run_no, v.*
FROM (VALUES (1, TIMESTAMP '2025-05-01'), (2, TIMESTAMP '2025-06-01'), (3, TIMESTAMP '2025-06-16'),
             (4, TIMESTAMP 'infinity')) runs(run_no, cutoff)
JOIN trade_versions v ON ingested_at < cutoff AND coalesce(superseded_at, 'infinity') >= cutoff
WHERE status = 'confirmed'
