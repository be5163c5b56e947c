-- uses: classified_positions
SELECT * EXCLUDE (policy, day_no) FROM classified_positions WHERE policy = 'chained' AND divergence_usd <> 0
