-- uses: calendar_flows
WITH days AS (
    SELECT *, is_trading_day AND NOT EXISTS (
                  FROM currency_countries c JOIN public_holidays USING (country)
                  WHERE c.currency = f.currency AND holiday_date = snapshot_date) AS is_business_day
    FROM calendar_flows f
)
SELECT snapshot_date, currency, is_business_day,
       seed + coalesce(sum(buys - sells) FILTER (is_business_day) OVER earlier, 0) AS opening_position_usd,
       if(is_business_day, buys, 0) AS net_buys_usd, if(is_business_day, sells, 0) AS net_sells_usd,
       opening_position_usd + net_buys_usd - net_sells_usd AS closing_position_usd,
       if(is_business_day, 0, confirmed_trade_count) AS ignored_trade_count
FROM days
WINDOW earlier AS (PARTITION BY currency ORDER BY day_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
