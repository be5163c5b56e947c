-- uses: merge_run_sources
SELECT run_no, trade_ref,
       CASE WHEN was.ingested_at IS NULL THEN 'insert' WHEN now.ingested_at IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       was.usd_equivalent AS old_usd, now.usd_equivalent AS new_usd,
       was.ingested_at AS old_ingested_at, now.ingested_at AS new_ingested_at
FROM merge_run_sources now
FULL JOIN (SELECT * REPLACE (run_no + 1 AS run_no) FROM merge_run_sources WHERE run_no < 4) was
    USING (run_no, trade_ref)
WHERE was.ingested_at IS DISTINCT FROM now.ingested_at
