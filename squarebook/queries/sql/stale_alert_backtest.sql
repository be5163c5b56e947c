WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY as_of_date, currency ORDER BY snapshot_date) AS place
    FROM (SELECT DISTINCT snapshot_date AS as_of_date FROM daily_nop_snapshot)
    JOIN daily_nop_snapshot ON snapshot_date BETWEEN as_of_date - 15 AND as_of_date
)
SELECT as_of_date, currency, count(*) AS streak_length, min(snapshot_date) AS streak_start,
       max(snapshot_date) AS streak_end
FROM (SELECT *, place - row_number() OVER (PARTITION BY as_of_date, currency ORDER BY place) AS island
      FROM days WHERE confirmed_trade_count = 0)
GROUP BY as_of_date, currency, island
HAVING count(*) >= 5
QUALIFY island = max(island) OVER (PARTITION BY as_of_date, currency)
