-- uses: closing_observations
WITH RECURSIVE smoothed AS (
    SELECT currency, place + 1 AS place, closing_position_usd::DOUBLE AS level, 100000::DOUBLE AS spread
    FROM closing_observations WHERE place = 1
    UNION ALL
    SELECT currency, place + 1, 0.9 * level + 0.1 * clipped, greatest(10000, 0.9 * spread + 0.1 * abs(clipped - level))
    FROM (SELECT *, least(greatest(closing_position_usd, level - 3 * spread), level + 3 * spread) AS clipped
          FROM smoothed JOIN closing_observations USING (currency, place))
)
SELECT snapshot_date, currency, closing_position_usd,
       level - 3 * spread AS lower_limit_usd, level + 3 * spread AS upper_limit_usd,
       CASE WHEN closing_position_usd > upper_limit_usd + 0.005 THEN 'above'
            WHEN closing_position_usd < lower_limit_usd - 0.005 THEN 'below' ELSE 'none' END AS breach
FROM smoothed JOIN closing_observations USING (currency, place)
