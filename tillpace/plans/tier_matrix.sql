-- Staff per speed-tier and acquisition-tier cell, overall and peak.
SELECT 'overall' AS view, speed_tier, acq_tier, count(*) AS staff, sum(txns) AS txns,
       sum(acquisitions) AS acquisitions FROM s_overall GROUP BY ALL
UNION ALL
SELECT 'peak', speed_tier, acq_tier, count(*), sum(txns), sum(acquisitions) FROM s_peak GROUP BY ALL
