SELECT currency, sum(if(is_later, 0, amount_usd)) AS eod_position_usd, sum(amount_usd) AS live_position_usd,
       live_position_usd - eod_position_usd AS gap_usd, count(*) FILTER (is_later) AS post_cutoff_events,
       sum(if(is_later, amount_usd, 0)) AS post_cutoff_usd, gap_usd = post_cutoff_usd AS reconciled
FROM (SELECT *, publish_time > TIMESTAMP '2025-06-27 18:00:00' AS is_later FROM trades_ledger)
GROUP BY currency
