-- uses: csv_fields
WITH files AS (
    SELECT feed, file_name, coalesce(any_value(fields) FILTER (line_no = 1), []) AS header,
           string_split(if(feed = 'trade_blotter',
               'trade_ref,trade_date,value_date,currency,side,amount_local,rate,usd_equivalent,counterparty,trader,'
                   || 'status,notes,ingested_at',
               'snapshot_date,currency,is_trading_day,opening_position_usd,net_buys_usd,net_sells_usd,'
                   || 'closing_position_usd,confirmed_trade_count'), ',') AS expected
    FROM csv_fields GROUP BY feed, file_name
), placed AS (
    SELECT *, list_position(header, column_name) AS found_at, list_position(expected, column_name) AS expected_at
    FROM (SELECT *, unnest(list_distinct(header || expected)) AS column_name FROM files)
)
SELECT feed, file_name, column_name,
       CASE WHEN expected_at IS NULL THEN 'added' WHEN found_at IS NULL THEN 'missing'
            WHEN rank() OVER (shared ORDER BY found_at) <> rank() OVER (shared ORDER BY expected_at)
                THEN 'moved' END AS change
FROM placed
WINDOW shared AS (PARTITION BY feed, file_name, found_at + expected_at IS NULL)
QUALIFY change IS NOT NULL
