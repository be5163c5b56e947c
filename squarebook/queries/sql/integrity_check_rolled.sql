-- uses: rolled_positions
SELECT snapshot_date AS break_date, currency, opening_position_usd AS opening_today, closing_yesterday,
       opening_today - closing_yesterday AS break_amount
FROM rolled_positions
JOIN (SELECT snapshot_date + 1 AS snapshot_date, currency, closing_position_usd AS closing_yesterday
      FROM rolled_positions)
    USING (snapshot_date, currency)
WHERE break_amount <> 0
