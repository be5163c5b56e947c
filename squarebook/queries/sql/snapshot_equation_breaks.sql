SELECT snapshot_date, currency,
       CASE WHEN expected_closing IS NULL OR closing_position_usd IS NULL THEN 'incomplete'
            WHEN expected_closing <> closing_position_usd THEN 'equation_break'
            WHEN is_trading_day IS NOT TRUE AND (net_buys_usd <> 0 OR net_sells_usd <> 0) THEN 'flows_on_closed_day'
       END AS finding,
       expected_closing, closing_position_usd, closing_position_usd - expected_closing AS difference_usd
FROM (SELECT *, opening_position_usd::DECIMAL(38, 2) + net_buys_usd - net_sells_usd AS expected_closing
      FROM daily_nop_snapshot)
WHERE finding IS NOT NULL
