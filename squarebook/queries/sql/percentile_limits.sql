-- uses: closing_observations
WITH limits AS (
    SELECT currency, count(*) AS history_days,
           list_sort(list(closing_position_usd))[(count(*) + 19) // 20] AS short_limit_usd,
           list_sort(list(closing_position_usd))[(19 * count(*) + 19) // 20] AS long_limit_usd
    FROM closing_observations
    WHERE snapshot_date < '2025-06-01'
    GROUP BY currency
    HAVING count(*) >= 20
)
SELECT limits.*, count(closing) AS recent_days,
       count(*) FILTER (closing < short_limit_usd OR closing > long_limit_usd) AS own_breaches,
       count(*) FILTER (closing < -1500000 OR closing > 2000000) AS global_breaches
FROM limits
LEFT JOIN (SELECT currency, closing_position_usd AS closing FROM closing_observations
           WHERE snapshot_date >= '2025-06-01')
    USING (currency)
GROUP BY ALL
