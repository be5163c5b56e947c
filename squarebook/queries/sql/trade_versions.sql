-- uses: staged_trades
SELECT *,
       row_number() OVER (PARTITION BY trade_ref ORDER BY ingested_at) AS version_no,
       lead(ingested_at) OVER (PARTITION BY trade_ref ORDER BY ingested_at) AS superseded_at,
       ingested_at::DATE - trade_date AS days_late,
       coalesce(usd_equivalent * CASE side WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 END, 0)::DECIMAL(18, 2) AS signed_usd
FROM (SELECT DISTINCT * FROM staged_trades)
