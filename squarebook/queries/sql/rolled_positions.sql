-- uses: calendar_flows
SELECT *, buys AS net_buys_usd, sells AS net_sells_usd,
       seed + coalesce(sum(buys - sells) OVER earlier, 0) AS opening_position_usd,
       opening_position_usd + if(is_trading_day, buys - sells, 0) AS closing_position_usd
FROM calendar_flows
WINDOW earlier AS (PARTITION BY currency ORDER BY day_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
