-- Per export in arrival order: rows, time span and late rows.
, x_ex AS (
  SELECT export_id, received_at,
         lag(received_at) OVER (ORDER BY received_at, export_id) AS prev_received_at
  FROM tx_exports
)
SELECT e.export_id, e.received_at, count(t.export_id) AS rows,
       min(t.completed_at) AS first_completed, max(t.completed_at) AS last_completed,
       count_if(coalesce(t.completed_at < e.prev_received_at, false)) AS late_rows
FROM x_ex e LEFT JOIN p_tx t USING (export_id)
GROUP BY e.export_id, e.received_at
