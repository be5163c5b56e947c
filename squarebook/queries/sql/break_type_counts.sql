-- uses: classified_positions
SELECT currency, break_type, count(*) AS day_count, coalesce(sum(abs(divergence_usd)), 0) AS abs_divergence_usd
FROM classified_positions
WHERE policy = 'chained'
GROUP BY ALL
