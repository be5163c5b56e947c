SELECT * REPLACE (if(json_type(doc) = 'OBJECT' AND list_unique(json_keys(doc)) = len(json_keys(doc)), doc, NULL) AS doc)
FROM (SELECT DISTINCT message_id, publish_time, body, if(json_valid(body), body, NULL) AS doc FROM trade_messages)
