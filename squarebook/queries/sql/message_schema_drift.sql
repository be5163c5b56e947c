-- uses: message_objects
SELECT member, json_type, count(*) AS message_count, min(publish_time) AS first_seen, max(publish_time) AS last_seen,
       CASE json_type WHEN 'number' THEN member = 'amount_usd' WHEN 'null' THEN member = 'counterparty'
            WHEN 'string'
                THEN member IN ('trade_id', 'event_type', 'currency', 'trade_date', 'event_ts', 'counterparty')
            ELSE false END AS is_expected
FROM (SELECT publish_time, m.key AS member,
             CASE WHEN m.type = 'VARCHAR' THEN 'string' WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                  ELSE lower(m.type) END AS json_type
      FROM message_objects, LATERAL json_each(doc) m)
GROUP BY member, json_type
