-- The overall scorecard in staff order, as the workbook holds it.
SELECT CAST(row_number() OVER (ORDER BY staff) AS INTEGER) AS position,
       staff, txns, avg_mmss, pct_within_target, speed_tier, acquisitions, acq_per_100,
       conversion_rate, acq_tier, @RECOMMENDATION@ AS recommendation
FROM s_overall
