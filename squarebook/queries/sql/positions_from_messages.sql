-- uses: ledger_ingest_stream
SELECT currency, sum(amount_usd) AS live_position_usd, count(*) AS event_count,
       sum(if(is_later, 0, amount_usd)) AS eod_position_usd, count(*) FILTER (is_later) AS post_cutoff_events
FROM (SELECT *, publish_time > TIMESTAMP '2025-06-27 18:00:00' AS is_later FROM ledger_ingest_stream)
GROUP BY currency
