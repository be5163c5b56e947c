SELECT snapshot_date, currency, closing_position_usd,
       row_number() OVER (PARTITION BY currency ORDER BY snapshot_date) AS place
FROM daily_nop_snapshot
WHERE is_trading_day AND closing_position_usd IS NOT NULL
