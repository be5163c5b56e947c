SELECT * REPLACE (try_cast(round(amount_local / nullif(rate, 0), 2) AS DECIMAL(18, 2)) AS usd_equivalent)
FROM trade_blotter
