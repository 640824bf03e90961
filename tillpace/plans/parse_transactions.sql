-- Typed transactions, one per raw line.
SELECT export_id, receipt_id, staff, duration_min, txn_seconds, completed_at, hour, order_type,
       order_source, order_method FROM p_tx_h
