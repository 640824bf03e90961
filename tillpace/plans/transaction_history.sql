-- Each receipt once, with the newest known value of every column.
, x_hist AS (
  SELECT t.export_id, t.receipt_id, t.transaction_by AS staff,
         CASE WHEN isfinite(t.dur0) THEN t.dur0 END * 60.0 AS txn_seconds,
         CASE WHEN t.completion_header IS NOT NULL THEN t.time_parsed END AS completed_at,
         t.order_type, t.order_source, t.order_method, e.received_at
  FROM x_tx_time t LEFT JOIN tx_exports e USING (export_id)
)
SELECT receipt_id,
       last(staff ORDER BY received_at NULLS FIRST, export_id) FILTER (WHERE staff IS NOT NULL) AS staff,
       last(txn_seconds ORDER BY received_at NULLS FIRST, export_id) FILTER (WHERE txn_seconds IS NOT NULL) AS txn_seconds,
       last(completed_at ORDER BY received_at NULLS FIRST, export_id) FILTER (WHERE completed_at IS NOT NULL) AS completed_at,
       last(order_type ORDER BY received_at NULLS FIRST, export_id) FILTER (WHERE order_type IS NOT NULL) AS order_type,
       last(order_source ORDER BY received_at NULLS FIRST, export_id) FILTER (WHERE order_source IS NOT NULL) AS order_source,
       last(order_method ORDER BY received_at NULLS FIRST, export_id) FILTER (WHERE order_method IS NOT NULL) AS order_method,
       count(DISTINCT export_id) AS deliveries,
       last(export_id ORDER BY received_at NULLS FIRST, export_id) AS last_export_id
FROM x_hist GROUP BY receipt_id
