-- uses: reconciliation_summary
SELECT DISTINCT ON (currency) * RENAME (divergence_amount AS divergence_usd, days_affected AS break_count)
FROM reconciliation_summary
ORDER BY break_date
