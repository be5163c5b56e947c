-- uses: booked_trades
SELECT trade_date, currency, reason, count(*) AS trade_count,
       coalesce(sum(usd_equivalent) FILTER (side = 'BUY'), 0) AS buys_usd,
       coalesce(sum(usd_equivalent) FILTER (side = 'SELL'), 0) AS sells_usd
FROM (SELECT t.*,
             CASE WHEN t.trade_date IS NULL OR t.currency IS NULL THEN 'missing_key'
                  WHEN t.currency NOT IN (SELECT currency FROM daily_nop_snapshot) THEN 'unknown_currency'
                  WHEN s.currency IS NULL THEN 'date_not_in_calendar'
                  WHEN s.is_trading_day IS NOT TRUE THEN 'non_trading_day' END AS reason
      FROM booked_trades t
      LEFT JOIN daily_nop_snapshot s ON s.currency = t.currency AND s.snapshot_date = t.trade_date)
WHERE reason IS NOT NULL
GROUP BY ALL
