-- uses: rolled_positions
SELECT snapshot_date, currency, opening_position_usd, net_buys_usd, net_sells_usd,
       opening_position_usd + buys - sells AS closing_position_usd, confirmed_trade_count
FROM rolled_positions
