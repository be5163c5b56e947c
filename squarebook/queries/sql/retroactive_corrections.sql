SELECT e.event_seq, trade_id, e.currency, e.event_type, e.trade_date, e.amount_usd,
       e.publish_time::DATE + if(e.publish_time::TIME > TIME '18:00:00', 1, 0) AS reported_on,
       (reported_on - e.trade_date)::INT AS days_after_trade,
       o.event_seq AS original_event_seq, o.amount_usd AS original_amount_usd
FROM trades_ledger e
LEFT JOIN (SELECT DISTINCT ON (trade_id) * FROM trades_ledger
           WHERE event_type = 'confirmation' ORDER BY publish_time, event_seq) o USING (trade_id)
WHERE e.event_type IN ('amendment', 'reversal') AND days_after_trade > 0
