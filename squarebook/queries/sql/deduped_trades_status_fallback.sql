-- uses: trade_versions
SELECT trade_ref, trade_date, currency, side, usd_equivalent, status, ingested_at,
       (SELECT count(*) FROM trade_versions later
        WHERE later.trade_ref = chosen.trade_ref AND later.ingested_at > chosen.ingested_at) AS skipped_versions
FROM (SELECT DISTINCT ON (trade_ref) * FROM trade_versions WHERE status IS NOT NULL ORDER BY ingested_at DESC) chosen
