-- uses: booked_trades
SELECT currency,
       row_number() OVER (PARTITION BY currency
                          ORDER BY abs(net_usd) DESC, counterparty NULLS LAST)::INT AS exposure_rank,
       counterparty, net_usd, gross_usd, trade_count, sum(net_usd) OVER (PARTITION BY currency) AS currency_net_usd
FROM (SELECT currency, counterparty, sum(signed_usd) AS net_usd, sum(usd_equivalent) AS gross_usd,
             count(*) AS trade_count
      FROM booked_trades
      WHERE currency IS NOT NULL AND usd_equivalent IS NOT NULL AND side IN ('BUY', 'SELL')
      GROUP BY ALL)
QUALIFY exposure_rank <= 5
