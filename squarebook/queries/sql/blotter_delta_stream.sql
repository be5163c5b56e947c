-- uses: trade_versions
WITH booked AS (
    SELECT trade_ref, ingested_at,
           CASE WHEN status = 'confirmed' AND side IN ('BUY', 'SELL') AND usd_equivalent IS NOT NULL
                     AND currency IS NOT NULL AND trade_date IS NOT NULL
                THEN {'currency': currency, 'trade_date': trade_date, 'usd': signed_usd} END AS now
    FROM trade_versions
), changed AS (
    SELECT *, lag(now) OVER (PARTITION BY trade_ref ORDER BY ingested_at) AS was FROM booked
    QUALIFY was IS DISTINCT FROM now
)
SELECT trade_ref, ingested_at, 'apply' AS entry, now.currency, now.trade_date, now.usd AS amount_usd
FROM changed WHERE now IS NOT NULL
UNION ALL
SELECT trade_ref, ingested_at, 'retract', was.currency, was.trade_date, -was.usd FROM changed WHERE was IS NOT NULL
