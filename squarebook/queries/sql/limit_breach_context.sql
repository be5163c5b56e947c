-- uses: limit_breaches
SELECT snapshot_date, b.currency, if(trade_ref IS NULL, 0, row_number() OVER newest_first)::INT AS trade_rank,
       breach_amount, trade_ref, trade_date, side, usd_equivalent
FROM limit_breaches b LEFT JOIN booked_trades t ON t.currency = b.currency AND trade_date <= snapshot_date
WINDOW newest_first AS (PARTITION BY snapshot_date, b.currency
                        ORDER BY trade_date DESC, ingested_at DESC, trade_ref DESC)
QUALIFY trade_rank <= 3
