-- uses: running_positions
SELECT currency, publish_time::DATE AS publish_date, arg_min(position_usd - amount_usd, place) AS opening_usd,
       greatest(opening_usd, max(position_usd)) AS high_usd, least(opening_usd, min(position_usd)) AS low_usd,
       arg_max(position_usd, place) AS closing_usd, count(*) AS event_count,
       count(*) FILTER (position_usd NOT BETWEEN -1500000 AND 2000000) AS events_beyond_limit
FROM running_positions
GROUP BY currency, publish_date
