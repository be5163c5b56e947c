-- uses: chained_positions
SELECT snapshot_date, currency, opening_position_usd, net_buys_usd, net_sells_usd, closing_position_usd,
       confirmed_trade_count
FROM chained_positions
