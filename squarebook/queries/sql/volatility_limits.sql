-- uses: closing_observations
SELECT *, CASE WHEN closing_position_usd > upper_limit_usd + 0.005 THEN 'above'
               WHEN closing_position_usd < lower_limit_usd - 0.005 THEN 'below' ELSE 'none' END AS breach
FROM (SELECT d.snapshot_date, d.currency, d.closing_position_usd,
             avg(e.closing_position_usd) - 3 * stddev_samp(e.closing_position_usd ORDER BY e.place) AS lower_limit_usd,
             avg(e.closing_position_usd) + 3 * stddev_samp(e.closing_position_usd ORDER BY e.place) AS upper_limit_usd
      FROM closing_observations d
      JOIN closing_observations e ON e.currency = d.currency AND e.place BETWEEN d.place - 20 AND d.place - 1
      GROUP BY ALL
      HAVING count(*) = 20)
