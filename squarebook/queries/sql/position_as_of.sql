WITH month_ends AS (SELECT unnest(['2025-03-31', '2025-04-30', '2025-05-31', '2025-06-30']::DATE[]) AS day),
known AS (
    SELECT v.day AS valid_date, k.day AS known_on, currency, sum(amount_usd) AS position_usd, count(*) AS event_count
    FROM month_ends v
    JOIN month_ends k ON k.day >= v.day
    JOIN trades_ledger ON trade_date <= v.day AND publish_time <= k.day + INTERVAL 18 HOUR
    GROUP BY ALL
)
SELECT p.*, p.position_usd - coalesce(f.position_usd, 0) AS restated_usd
FROM known p LEFT JOIN known f ON f.currency = p.currency AND f.valid_date = p.valid_date AND f.known_on = f.valid_date
