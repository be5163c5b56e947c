-- uses: chained_positions
WITH old_flows AS (
    SELECT trade_date AS snapshot_date, currency, true AS is_trading_day,
           sum(usd_equivalent) FILTER (side = 'BUY') AS old_buys,
           sum(usd_equivalent) FILTER (side = 'SELL') AS old_sells
    FROM trade_versions
    WHERE status = 'confirmed' AND ingested_at < '2025-06-23' AND coalesce(superseded_at, 'infinity') >= '2025-06-23'
    GROUP BY trade_date, currency
)
SELECT snapshot_date, currency,
       net_buys_usd - coalesce(old_buys, 0) AS buys_change_usd,
       net_sells_usd - coalesce(old_sells, 0) AS sells_change_usd,
       seed + sum(coalesce(old_buys, 0) - coalesce(old_sells, 0))
           OVER (PARTITION BY currency ORDER BY day_no) AS old_closing,
       closing_position_usd AS new_closing
FROM chained_positions LEFT JOIN old_flows USING (snapshot_date, currency, is_trading_day)
WHERE snapshot_date < '2025-06-23'
QUALIFY buys_change_usd <> 0 OR sells_change_usd <> 0 OR old_closing IS DISTINCT FROM new_closing
