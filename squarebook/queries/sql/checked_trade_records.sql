-- uses: csv_records
SELECT file_name, line_no, delivered_on, line, cell['trade_ref'] AS trade_ref,
       try_cast(cell['trade_date'] AS DATE) AS trade_date, try_cast(cell['value_date'] AS DATE) AS value_date,
       cell['currency'] AS currency, cell['side'] AS side,
       try_cast(regexp_extract(cell['amount_local'], '^-?\d+(\.\d{1,3}0*)?$') AS DECIMAL(18, 3)) AS amount_local,
       try_cast(regexp_extract(cell['rate'], '^-?\d+(\.\d+)?$') AS DOUBLE) AS rate,
       try_cast(regexp_extract(cell['usd_equivalent'], '^-?\d+(\.\d{1,2}0*)?$') AS DECIMAL(18, 2)) AS usd_equivalent,
       cell['counterparty'] AS counterparty, cell['trader'] AS trader, cell['status'] AS status, cell['notes'] AS notes,
       try_strptime(cell['ingested_at'], '%Y-%m-%d %H:%M:%S') AS ingested_at,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN cell['trade_ref'] || cell['trade_date'] || cell['ingested_at'] IS NULL THEN 'missing_field'
            WHEN trade_date::TEXT IS DISTINCT FROM cell['trade_date']
                 OR value_date::TEXT IS DISTINCT FROM cell['value_date'] THEN 'bad_date'
            WHEN ingested_at::TEXT IS DISTINCT FROM cell['ingested_at'] THEN 'bad_timestamp'
            WHEN amount_local IS NULL AND cell['amount_local'] IS NOT NULL OR rate IS NULL AND cell['rate'] IS NOT NULL
                 OR usd_equivalent IS NULL AND cell['usd_equivalent'] IS NOT NULL THEN 'bad_number'
            WHEN coalesce(rate, 0) <= 0 THEN 'zero_rate' END AS reason
FROM csv_records
WHERE feed = 'trade_blotter'
