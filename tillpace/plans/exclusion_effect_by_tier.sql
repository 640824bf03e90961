-- Staff that each list version removes, and the tier changes of the others.
SELECT v.version, t.acq_tier,
       count_if(a.staff IS NOT NULL AND b.staff IS NULL) AS removed,
       count_if(b.staff IS NOT NULL) AS remaining,
       count(*) FILTER ((a.acq_tier = 'Low' AND b.acq_tier <> 'Low') OR (a.acq_tier = 'Mid' AND b.acq_tier = 'High')) AS moved_up,
       count(*) FILTER ((a.acq_tier = 'High' AND b.acq_tier <> 'High') OR (a.acq_tier = 'Mid' AND b.acq_tier = 'Low')) AS moved_down
FROM (SELECT DISTINCT version FROM exclusion_lists) v
CROSS JOIN (VALUES ('Low'), ('Mid'), ('High')) t(acq_tier)
LEFT JOIN all_staff a ON a.acq_tier = t.acq_tier
LEFT JOIN by_version b ON b.staff = a.staff AND b.version = v.version
GROUP BY v.version, t.acq_tier
