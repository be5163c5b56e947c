-- uses: rolled_positions
SELECT snapshot_date, currency, if(day_no <= 2, opening_position_usd, NULL) AS opening_position_usd, net_buys_usd,
       net_sells_usd, if(day_no <= 2, closing_position_usd, NULL) AS closing_position_usd, confirmed_trade_count
FROM rolled_positions
