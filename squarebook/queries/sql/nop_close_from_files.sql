-- uses: staged_trade_records, load_nop_snapshot
WITH flows AS (
    SELECT trade_date AS snapshot_date, currency, true AS is_trading_day,
           sum(usd_equivalent) FILTER (side = 'BUY') AS buys, sum(usd_equivalent) FILTER (side = 'SELL') AS sells
    FROM (SELECT DISTINCT ON (trade_ref) *
          FROM staged_trade_records ORDER BY ingested_at DESC, file_name DESC, line_no DESC)
    WHERE status = 'confirmed'
    GROUP BY trade_date, currency
), days AS (
    SELECT snapshot_date, currency, coalesce(buys, 0) AS bought, coalesce(sells, 0) AS sold,
           closing_position_usd AS reported,
           first_value(opening_position_usd) OVER history + sum(bought - sold) OVER history AS closing
    FROM load_nop_snapshot LEFT JOIN flows USING (snapshot_date, currency, is_trading_day)
    WINDOW history AS (PARTITION BY currency ORDER BY snapshot_date)
)
SELECT snapshot_date, currency, closing - bought + sold AS opening_position_usd, bought AS net_buys_usd,
       sold AS net_sells_usd,
       closing AS closing_position_usd, reported AS snapshot_closing, closing - reported AS divergence_usd
FROM days
