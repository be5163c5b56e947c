SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+')
               THEN [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                     FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] END AS fields
FROM (SELECT 'trade_blotter' AS feed, * FROM blotter_csv_lines
      UNION ALL SELECT 'daily_nop_snapshot', * FROM snapshot_csv_lines)
