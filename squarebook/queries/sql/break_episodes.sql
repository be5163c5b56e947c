-- uses: chained_positions
WITH days AS (
    SELECT *, closing_position_usd - snapshot_closing AS gap, max(day_no) OVER (PARTITION BY currency) AS last_day_no
    FROM chained_positions
)
SELECT currency, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date, count(*) AS days_affected,
       arg_min(gap, day_no) AS first_divergence_usd, max(abs(gap)) AS max_abs_divergence_usd,
       bool_or(day_no = last_day_no) AS is_open
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY currency ORDER BY day_no) AS island FROM days WHERE gap <> 0)
GROUP BY currency, island
