-- uses: booked_trades
SELECT s.snapshot_date, s.currency, coalesce(s.is_trading_day, false) AS is_trading_day,
       s.opening_position_usd AS snapshot_opening, s.net_buys_usd AS snapshot_net_buys,
       s.net_sells_usd AS snapshot_net_sells, s.closing_position_usd AS snapshot_closing,
       row_number() OVER history AS day_no,
       first_value(s.opening_position_usd) OVER history::DECIMAL(38, 2) AS seed,
       coalesce(buys, 0) AS buys, coalesce(sells, 0) AS sells, coalesce(trades, 0) AS confirmed_trade_count,
       coalesce(late_trades, 0) AS late_trade_count, coalesce(late_usd, 0) AS late_usd
FROM daily_nop_snapshot s
LEFT JOIN (SELECT trade_date AS snapshot_date, currency, count(*) AS trades,
                  sum(usd_equivalent) FILTER (side = 'BUY') AS buys,
                  sum(usd_equivalent) FILTER (side = 'SELL') AS sells,
                  count(*) FILTER (days_late > 3) AS late_trades, sum(signed_usd) FILTER (days_late > 3) AS late_usd
           FROM booked_trades GROUP BY ALL) USING (snapshot_date, currency)
WINDOW history AS (PARTITION BY s.currency ORDER BY s.snapshot_date)
