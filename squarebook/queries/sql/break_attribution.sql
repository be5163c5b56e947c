-- uses: calendar_flows
SELECT snapshot_date, currency, buys - sells - snapshot_net_buys + snapshot_net_sells AS flow_gap_usd,
       late_trade_count, late_usd, flow_gap_usd - late_usd AS unexplained_usd,
       CASE WHEN unexplained_usd = 0 THEN 'late_trades' WHEN abs(unexplained_usd) <= 1 THEN 'rounding'
            ELSE 'unexplained' END
           AS cause
FROM calendar_flows
WHERE is_trading_day AND flow_gap_usd <> 0
