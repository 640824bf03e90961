-- Acquisition-rate quartiles over eligible staff with the run time.
SELECT p25, p75, eligible_staff, current_timestamp AS generated_at FROM s_thresholds
