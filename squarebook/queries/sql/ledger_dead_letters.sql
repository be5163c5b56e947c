-- uses: checked_messages
SELECT message_id, publish_time, reason, field, body FROM checked_messages WHERE reason IS NOT NULL
