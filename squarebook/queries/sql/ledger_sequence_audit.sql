SELECT * FROM (
    SELECT e.event_seq,
           unnest([if(bool_or(p.event_ts > e.event_ts), 'out_of_order', NULL),
                   if(e.event_type IN ('amendment', 'reversal') AND count(*) FILTER (p.event_type = 'confirmation') = 0,
                      'orphan', NULL),
                   if(bool_or(p.event_type = e.event_type AND p.amount_usd = e.amount_usd AND p.event_ts = e.event_ts),
                      'duplicate', NULL),
                   if(e.event_type = 'reversal' AND e.amount_usd + coalesce(sum(p.amount_usd), 0) <> 0,
                      'residual', NULL)]) AS issue,
           e.trade_id, count(p.event_seq) + 1 AS event_no
    FROM trades_ledger e
    LEFT JOIN trades_ledger p
        ON p.trade_id = e.trade_id AND (p.publish_time, p.event_seq) < (e.publish_time, e.event_seq)
    GROUP BY e.event_seq, e.trade_id, e.event_type, e.amount_usd)
WHERE issue IS NOT NULL
