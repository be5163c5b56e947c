-- uses: trade_versions
SELECT * FROM trade_versions WHERE superseded_at IS NULL AND status = 'confirmed'
