-- uses: chained_positions
SELECT snapshot_date, count(*) AS currency_count,
       sum(greatest(closing_position_usd, 0)) AS long_usd, sum(least(closing_position_usd, 0)) AS short_usd,
       count(*) FILTER (closing_position_usd > 2000000) AS long_breaches,
       count(*) FILTER (closing_position_usd < -1500000) AS short_breaches,
       count(*) FILTER (closing_position_usd <> snapshot_closing) AS break_count,
       count(*) FILTER (confirmed_trade_count = 0) AS idle_count
FROM chained_positions
GROUP BY ALL
