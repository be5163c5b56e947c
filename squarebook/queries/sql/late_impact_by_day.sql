-- uses: late_trade_impact
SELECT currency, trade_date, coalesce(sum(COLUMNS('_usd$')), 0), count(*) AS late_trade_count,
       max(days_late) AS max_days_late
FROM late_trade_impact
GROUP BY ALL
