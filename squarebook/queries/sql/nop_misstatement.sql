-- uses: chained_positions
SELECT snapshot_date, currency, closing_position_usd AS corrected_closing,
       seed + sum(if(is_trading_day, buys - sells - late_usd, 0))
           OVER (PARTITION BY currency ORDER BY day_no) AS naive_closing,
       naive_closing - corrected_closing AS misstatement_usd
FROM chained_positions
