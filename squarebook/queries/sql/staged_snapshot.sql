SELECT * FROM daily_nop_snapshot
