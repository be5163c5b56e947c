-- uses: csv_records
WITH typed AS (
    SELECT *, [cell['opening_position_usd'], cell['net_buys_usd'], cell['net_sells_usd'],
               cell['closing_position_usd']] AS texts
    FROM csv_records WHERE feed = 'daily_nop_snapshot'
)
SELECT file_name, line_no, delivered_on, line, try_cast(cell['snapshot_date'] AS DATE) AS snapshot_date,
       cell['currency'] AS currency,
       MAP {'1': true, 'true': true, '0': false, 'false': false}[lower(cell['is_trading_day'])] AS is_trading_day,
       amounts[1] AS opening_position_usd, amounts[2] AS net_buys_usd, amounts[3] AS net_sells_usd,
       amounts[4] AS closing_position_usd,
       try_cast(regexp_extract(cell['confirmed_trade_count'], '^\d+$') AS BIGINT) AS confirmed_trade_count,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN cell['snapshot_date'] IS NULL OR currency IS NULL THEN 'missing_field'
            WHEN snapshot_date::TEXT IS DISTINCT FROM cell['snapshot_date'] THEN 'bad_date'
            WHEN is_trading_day IS NULL AND cell['is_trading_day'] IS NOT NULL THEN 'bad_flag'
            WHEN list_count(amounts) < list_count(texts)
                 OR confirmed_trade_count IS NULL AND cell['confirmed_trade_count'] IS NOT NULL
                     THEN 'bad_number' END AS reason
FROM (SELECT *, [try_cast(regexp_extract(t, '^-?\d+(\.\d{1,2}0*)?$') AS DECIMAL(18, 2)) FOR t IN texts] AS amounts
      FROM typed)
