-- uses: checked_messages
SELECT message_id, trade_id, event_type, currency, amount_usd, trade_date, counterparty, event_ts, publish_time
FROM checked_messages
WHERE reason IS NULL
