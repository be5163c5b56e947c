-- uses: booked_trades
SELECT currency, count(*) AS trade_count, count(drift) AS compared_count,
       count(*) FILTER (drift <> 0) AS mismatch_count,
       coalesce(sum(drift), 0) AS net_drift_usd, max(abs(drift)) AS max_abs_drift_usd,
       count(*) FILTER (amount_local > 2147483647 OR amount_local < -2147483648) AS over_int32_count
FROM (SELECT t.currency, t.amount_local, raw.usd_equivalent::DECIMAL(38, 2) - t.usd_equivalent AS drift
      FROM booked_trades t JOIN (SELECT DISTINCT * FROM trade_blotter) raw USING (trade_ref, ingested_at))
GROUP BY ALL
