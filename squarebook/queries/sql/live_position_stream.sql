SELECT currency, sum(amount_usd) AS position_usd, count(*) AS event_count, max(publish_time) AS last_publish_time
FROM trades_ledger
GROUP BY ALL
