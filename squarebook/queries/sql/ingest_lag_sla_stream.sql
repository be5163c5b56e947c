SELECT time_bucket(INTERVAL 5 MINUTE, publish_time) AS interval_start, count(*) AS event_count,
       count(*) FILTER (delay > 60000000) AS over_sla_count, count(*) FILTER (delay < 0) AS negative_count,
       max(delay) AS max_delay_us
FROM (SELECT publish_time, epoch_us(publish_time) - epoch_us(event_ts) AS delay FROM trades_ledger)
GROUP BY ALL
