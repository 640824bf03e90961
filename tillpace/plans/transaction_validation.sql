-- Data-quality counts per transaction export.
, x_tv AS (
  SELECT export_id, count(*) AS rows,
         count_if(transaction_by IS NULL) AS null_staff,
         count_if(transaction_time IS NULL) AS missing_duration,
         count_if(transaction_time IS NOT NULL AND NOT coalesce(isfinite(dur0), false)) AS bad_duration,
         count_if(transaction_completed IS NOT NULL AND time_parsed IS NULL) AS bad_text_time
  FROM x_tx_time GROUP BY export_id
), x_distinct AS (
  SELECT export_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM txn_times) GROUP BY export_id
)
SELECT e.export_id, coalesce(v.rows, 0) AS rows, coalesce(v.null_staff, 0) AS null_staff,
       coalesce(v.missing_duration, 0) AS missing_duration, coalesce(v.bad_duration, 0) AS bad_duration,
       CASE WHEN e.completion_header IS NULL THEN 0 ELSE coalesce(v.bad_text_time, 0) END AS bad_time,
       e.completion_header IS NULL AS no_time_column,
       coalesce(v.rows, 0) - coalesce(d.distinct_rows, 0) AS repeated
FROM x_export_time e LEFT JOIN x_tv v USING (export_id) LEFT JOIN x_distinct d USING (export_id)
