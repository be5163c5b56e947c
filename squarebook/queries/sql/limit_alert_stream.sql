-- uses: running_positions
WITH RECURSIVE candidates AS MATERIALIZED (SELECT * FROM running_positions
                                           WHERE position_usd NOT BETWEEN -1500000 AND 2000000),
fired AS (
    SELECT currency, min(place) AS place, min(publish_time) AS triggered_at FROM candidates GROUP BY ALL
    UNION ALL
    SELECT currency, min(c.place), min(publish_time)
    FROM fired JOIN candidates c USING (currency)
    WHERE publish_time >= triggered_at + INTERVAL 30 MINUTE
    GROUP BY ALL
)
SELECT event_seq, currency, triggered_at, position_usd,
       position_usd - if(position_usd > 0, 2000000, -1500000) AS breach_amount
FROM fired JOIN candidates USING (currency, place)
