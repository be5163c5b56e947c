-- uses: calendar_flows
SELECT snapshot_date, currency, is_trading_day, if(day_no = 1, snapshot_opening, NULL) AS seed_opening_usd,
       buys AS net_buys_usd, sells AS net_sells_usd, confirmed_trade_count
FROM calendar_flows
