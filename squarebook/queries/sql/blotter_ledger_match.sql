-- uses: trade_versions
SELECT trade_ref,
       CASE WHEN blotter_usd IS NULL THEN 'missing_in_blotter' WHEN ledger_usd IS NULL THEN 'missing_in_ledger'
            WHEN status IS DISTINCT FROM 'confirmed' THEN 'not_confirmed'
            WHEN abs(blotter_usd - ledger_usd) <= 0.05 THEN 'rounding' ELSE 'amount_mismatch' END AS outcome,
       blotter_usd, ledger_usd, coalesce(blotter_usd, 0) - coalesce(ledger_usd, 0) AS difference_usd
FROM (SELECT *, if(status = 'confirmed', signed_usd, 0) AS blotter_usd FROM trade_versions WHERE superseded_at IS NULL)
FULL JOIN (SELECT trade_id AS trade_ref, sum(amount_usd) AS ledger_usd FROM trades_ledger GROUP BY ALL)
    USING (trade_ref)
WHERE difference_usd <> 0
