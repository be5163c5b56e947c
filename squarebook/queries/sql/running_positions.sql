SELECT *, sum(amount_usd) OVER published AS position_usd, row_number() OVER published AS place
FROM trades_ledger
WINDOW published AS (PARTITION BY currency ORDER BY publish_time, event_seq)
