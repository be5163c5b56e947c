-- uses: trade_versions
SELECT v.trade_ref, v.version_no, v.ingested_at AS valid_from, v.superseded_at AS valid_to, v.status,
       p.status AS previous_status,
       CASE WHEN v.version_no > 1 THEN concat_ws(',',
           if(v.amount_local IS DISTINCT FROM p.amount_local, 'amount_local', NULL),
           if(v.currency IS DISTINCT FROM p.currency, 'currency', NULL),
           if(v.rate IS DISTINCT FROM p.rate, 'rate', NULL),
           if(v.side IS DISTINCT FROM p.side, 'side', NULL),
           if(v.status IS DISTINCT FROM p.status, 'status', NULL),
           if(v.trade_date IS DISTINCT FROM p.trade_date, 'trade_date', NULL)) END AS changed_fields
FROM trade_versions v
LEFT JOIN trade_versions p ON p.trade_ref = v.trade_ref AND p.version_no = v.version_no - 1
