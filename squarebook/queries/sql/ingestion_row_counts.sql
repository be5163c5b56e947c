SELECT ingested_at::DATE AS ingested_on, count(*) AS raw_rows,
       count(*) FILTER (fate = 'repeated') AS repeated_rows,
       count(*) FILTER (fate = 'superseded') AS superseded_rows,
       count(*) FILTER (fate = 'blank') AS null_status_rows,
       count(*) FILTER (fate = 'confirmed') AS confirmed_rows,
       count(*) FILTER (fate = 'other') AS other_status_rows
FROM (SELECT ingested_at,
             CASE WHEN row_number() OVER (PARTITION BY trade_ref, ingested_at) > 1 THEN 'repeated'
                  WHEN ingested_at < max(ingested_at) OVER (PARTITION BY trade_ref) THEN 'superseded'
                  WHEN status IS NULL THEN 'blank'
                  WHEN status = 'confirmed' THEN 'confirmed'
                  ELSE 'other' END AS fate
      FROM trade_blotter)
GROUP BY ALL
