SELECT day::DATE AS as_of_date, currency, sum(amount_usd) AS position_usd, count(*) AS event_count
FROM generate_series(DATE '2025-03-01', DATE '2025-06-30', INTERVAL 1 DAY) days(day)
JOIN trades_ledger ON publish_time <= day + INTERVAL 18 HOUR
GROUP BY ALL
