SELECT trade_id, last(currency ORDER BY publish_time, event_seq) AS currency,
       if(last(event_type ORDER BY publish_time, event_seq) = 'reversal', 'reversed', 'open') AS state,
       sum(amount_usd) AS net_usd, count(*) AS event_count,
       count(*) FILTER (event_type = 'amendment') AS amendment_count,
       max(publish_time) AS last_publish_time
FROM trades_ledger
GROUP BY trade_id
