-- Acquisition-rate quartiles over eligible staff, nobody excluded.
SELECT p25, p75, eligible_staff FROM s_thresholds
