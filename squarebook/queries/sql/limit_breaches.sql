-- uses: chained_positions
SELECT snapshot_date, currency, closing_position_usd,
       closing_position_usd - least(greatest(closing_position_usd, -1500000), 2000000) AS breach_amount
FROM chained_positions
WHERE breach_amount <> 0
