-- Transactions that count for the scorecard.
SELECT export_id, receipt_id, staff, txn_seconds, completed_at, hour, order_type, order_source,
       order_method, is_peak FROM f_tx
