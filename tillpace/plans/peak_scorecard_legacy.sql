-- Peak scorecard under the legacy count: peak receipts of any fee, only for staff
-- with a loyalty fee overall.
, x_legacy AS (
  SELECT s.staff, s.txns, s.avg_mmss, s.pct_within_target, s.speed_tier,
         CASE WHEN s.staff IN (SELECT staff FROM s_acq) THEN coalesce(p.peak_receipts, 0) ELSE 0 END AS acquisitions
  FROM s_peak_speed s LEFT JOIN s_peak_any p USING (staff)
), x_legacy_rates AS (
  SELECT *, round_even(acquisitions / txns * 100.0 * 1000, 0) / 1000 AS acq_per_100,
         round_even(acquisitions / txns * 10000, 0) / 10000 AS conversion_rate
  FROM x_legacy
), x_legacy_tiers AS (
  SELECT r.*, CASE WHEN r.acq_per_100 IS NULL THEN 'Low' WHEN r.acq_per_100 >= t.p75 THEN 'High'
                   WHEN r.acq_per_100 < t.p25 THEN 'Low' ELSE 'Mid' END AS acq_tier
  FROM x_legacy_rates r, s_thresholds t
)
SELECT staff, txns, avg_mmss, pct_within_target, speed_tier, acquisitions, acq_per_100,
       conversion_rate, acq_tier, @RECOMMENDATION@ AS recommendation
FROM x_legacy_tiers
