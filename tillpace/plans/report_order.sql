-- Report row order of the overall scorecard.
SELECT CAST(row_number() OVER (ORDER BY speed_tier, acq_per_100 DESC, staff) AS INTEGER) AS position,
       staff, speed_tier, acq_per_100, acq_tier FROM s_overall
