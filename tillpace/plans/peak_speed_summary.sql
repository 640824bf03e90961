-- Speed summary per staff member over peak-hour transactions.
SELECT staff, txns, avg_seconds, avg_mmss, pct_within_target, speed_tier FROM s_peak_speed
