SELECT snapshot_date, currency, day_no - row_number() OVER (PARTITION BY currency ORDER BY day_no) AS island
FROM (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY snapshot_date) AS day_no FROM daily_nop_snapshot)
WHERE confirmed_trade_count = 0
