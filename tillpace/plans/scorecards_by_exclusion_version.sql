-- The overall scorecard replayed for every former-staff list version (run with
-- nobody excluded in the shared steps).
, x_vn AS (
  SELECT DISTINCT version, list_transform([n], @NORM@)[1] AS name
  FROM (SELECT version, unnest(former_staff) AS n FROM exclusion_lists)
), x_vr AS (
  SELECT v.version, r.*
  FROM (SELECT DISTINCT version FROM exclusion_lists) v, x_overall_rates r
  WHERE NOT EXISTS (SELECT 1 FROM x_vn n WHERE n.version = v.version
                    AND n.name = list_transform([r.staff], @NORM@)[1])
), x_vt AS (
  SELECT version, quantile_cont(acq_per_100, 0.25) AS p25, quantile_cont(acq_per_100, 0.75) AS p75
  FROM x_vr WHERE txns >= 30 GROUP BY version
), x_vtier AS (
  SELECT r.*, CASE WHEN r.acq_per_100 IS NULL THEN 'Low' WHEN r.acq_per_100 >= coalesce(t.p75, 0.0) THEN 'High'
                   WHEN r.acq_per_100 < coalesce(t.p25, 0.0) THEN 'Low' ELSE 'Mid' END AS acq_tier
  FROM x_vr r LEFT JOIN x_vt t USING (version)
)
SELECT version, staff, speed_tier, acquisitions, acq_tier, @RECOMMENDATION@ AS recommendation FROM x_vtier
