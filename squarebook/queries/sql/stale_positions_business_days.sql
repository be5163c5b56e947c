-- uses: chained_positions
WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY currency ORDER BY day_no) AS place
    FROM chained_positions
    WHERE is_trading_day AND snapshot_date BETWEEN '2025-06-15' AND '2025-06-30'
)
SELECT currency, min(snapshot_date) AS streak_start, max(snapshot_date) AS streak_end, count(*) AS streak_length,
       last(closing_position_usd ORDER BY place) AS position_usd
FROM (SELECT *, place - row_number() OVER (PARTITION BY currency ORDER BY place) AS island
      FROM days WHERE confirmed_trade_count = 0)
GROUP BY currency, island
HAVING count(*) >= 5
