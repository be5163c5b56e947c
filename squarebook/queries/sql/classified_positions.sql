-- uses: chained_positions, rolled_positions
SELECT policy, day_no, snapshot_date, currency,
       opening_position_usd AS computed_opening, snapshot_opening, net_buys_usd AS computed_net_buys, snapshot_net_buys,
       net_sells_usd AS computed_net_sells, snapshot_net_sells, closing_position_usd AS computed_closing,
       snapshot_closing,
       closing_position_usd - snapshot_closing AS divergence_usd,
       CASE
           WHEN (net_buys_usd <> snapshot_net_buys OR net_sells_usd <> snapshot_net_sells) IS NOT TRUE
               THEN CASE WHEN computed_opening <> snapshot_opening THEN 'opening_break'
                         WHEN divergence_usd <> 0 THEN 'closing_break'
                         ELSE 'snapshot_unknown' END
           WHEN computed_opening <> snapshot_opening THEN 'opening_and_flows_break'
           WHEN divergence_usd <> 0 THEN 'closing_and_flows_break'
           ELSE 'flows_break'
       END AS break_type
FROM (SELECT 'chained' AS policy, * FROM chained_positions
      UNION ALL BY NAME SELECT 'rolled' AS policy, * FROM rolled_positions)
