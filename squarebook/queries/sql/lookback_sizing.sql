-- uses: trade_versions
SELECT days_late::INT AS days_late, count(*) FILTER (version_no = 1) AS first_versions,
       count(*) FILTER (version_no > 1) AS later_versions,
       sum(count(*)) OVER (ORDER BY v.days_late) / sum(count(*)) OVER () AS cumulative_share
FROM trade_versions v
WHERE trade_date IS NOT NULL
GROUP BY v.days_late
