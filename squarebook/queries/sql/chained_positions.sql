-- uses: calendar_flows
SELECT *,
       seed + coalesce(sum(net_buys_usd - net_sells_usd) OVER earlier, 0) AS opening_position_usd,
       opening_position_usd + net_buys_usd - net_sells_usd AS closing_position_usd
FROM (SELECT *, if(is_trading_day, buys, 0) AS net_buys_usd, if(is_trading_day, sells, 0) AS net_sells_usd
      FROM calendar_flows)
WINDOW earlier AS (PARTITION BY currency ORDER BY day_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
