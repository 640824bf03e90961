-- The peak-hours scorecard, tiered with the overall quartiles.
SELECT staff, txns, avg_mmss, pct_within_target, speed_tier, acquisitions, acq_per_100,
       conversion_rate, acq_tier, @RECOMMENDATION@ AS recommendation
FROM s_peak
