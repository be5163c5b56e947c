-- uses: booked_trades
SELECT trade_date, currency,
       sum(if(side = 'BUY', usd_equivalent, 0)) AS net_buys_usd,
       sum(if(side = 'SELL', usd_equivalent, 0)) AS net_sells_usd,
       count(*) AS confirmed_trade_count
FROM booked_trades
GROUP BY ALL
