-- Span of counted, timed activity per staff spelling, without exclusions.
SELECT staff, min(completed_at) AS first_completed, max(completed_at) AS last_completed,
       count(DISTINCT CAST(completed_at AS DATE)) AS active_days, count(*) AS txns,
       list_transform([staff], @NORM@)[1] IN (SELECT name FROM x_current_names) AS excluded
FROM x_norm_tx WHERE completed_at IS NOT NULL GROUP BY staff
