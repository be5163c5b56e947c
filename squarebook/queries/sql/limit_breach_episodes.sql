WITH days AS (
    SELECT snapshot_date, currency, row_number() OVER (PARTITION BY currency ORDER BY snapshot_date DESC) AS age,
           (closing_position_usd - least(greatest(closing_position_usd, -1500000), 2000000))::DECIMAL(38, 2) AS excess,
           if(excess > 0, 'long', 'short') AS direction
    FROM daily_nop_snapshot
)
SELECT currency, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date, direction, count(*) AS day_count,
       first(excess ORDER BY abs(excess) DESC) AS peak_breach_usd,
       first(snapshot_date ORDER BY abs(excess) DESC, snapshot_date) AS peak_date, min(age) = 1 AS is_open
FROM (SELECT *, age - row_number() OVER (PARTITION BY currency, direction ORDER BY age) AS island FROM days
      WHERE excess <> 0)
GROUP BY currency, direction, island
