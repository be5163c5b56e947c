-- uses: limit_days, reported_idle_days
SELECT finding, row_number() OVER (PARTITION BY finding ORDER BY days DESC, currency)::INT AS finding_rank,
       currency, days
FROM (SELECT 'days_above_long_limit', currency, long_days FROM limit_days
      UNION ALL SELECT 'days_below_short_limit', currency, short_days FROM limit_days
      UNION ALL SELECT 'idle_days', currency, stale_days FROM limit_days
      UNION ALL SELECT 'longest_idle_streak', currency, max(length)
                FROM (SELECT currency, count(*) AS length FROM reported_idle_days GROUP BY currency, island)
                GROUP BY currency) figures(finding, currency, days)
WHERE days > 0
QUALIFY finding_rank <= 5
