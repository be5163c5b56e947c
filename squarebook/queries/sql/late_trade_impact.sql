-- uses: booked_trades
SELECT trade_ref, trade_date, currency, side, usd_equivalent, ingested_at,
       if(side = 'BUY', usd_equivalent, 0) AS missed_net_buys_usd,
       if(side = 'SELL', usd_equivalent, 0) AS missed_net_sells_usd,
       if(side = 'BUY', usd_equivalent, -usd_equivalent) AS net_nop_impact_usd,
       1::BIGINT AS late_trade_count, days_late
FROM booked_trades
WHERE days_late > 3
