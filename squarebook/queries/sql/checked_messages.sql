-- uses: message_objects
WITH texts AS (
    SELECT *, map_from_entries([(name, doc ->> name) FOR name IN json_keys(doc) IF json_type(doc, name) = 'VARCHAR'])
        AS strings,
           try_cast((doc -> 'amount_usd')::TEXT AS DECIMAL(38, 20)) AS amount
    FROM message_objects
), typed AS (
    SELECT message_id, publish_time, body, doc,
           nullif(strings['trade_id'], '') AS trade_id,
           if(strings['event_type'] IN ('confirmation', 'amendment', 'reversal'),
              strings['event_type'], NULL) AS event_type,
           nullif(strings['currency'], '') AS currency,
           try_cast(if(amount = round(amount, 2), amount, NULL) AS DECIMAL(18, 2)) AS amount_usd,
           try_cast(regexp_extract(strings['trade_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS trade_date,
           strings['counterparty'] AS counterparty,
           try_strptime(if(length(strings['event_ts']) = 24, strings['event_ts'], NULL),
                        '%Y-%m-%dT%H:%M:%S.%gZ') AS event_ts
    FROM texts
)
SELECT *, CASE WHEN doc IS NULL THEN NULL WHEN trade_id IS NULL THEN 'trade_id'
               WHEN event_type IS NULL THEN 'event_type'
               WHEN currency IS NULL THEN 'currency' WHEN amount_usd IS NULL THEN 'amount_usd'
               WHEN trade_date IS NULL THEN 'trade_date' WHEN event_ts IS NULL THEN 'event_ts' END AS field,
       CASE WHEN doc IS NULL THEN 'not_json_object' WHEN json_type(doc, field) <> 'NULL' THEN 'bad_value'
            WHEN field IS NOT NULL THEN 'missing_field' END AS reason
FROM typed
