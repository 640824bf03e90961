-- Receipts on two or more transaction rows.
SELECT receipt_id, count(*) AS rows, count(DISTINCT export_id) AS exports,
       count(DISTINCT (transaction_by, transaction_time, transaction_completed, order_type, order_source, order_method)) = 1 AS identical
FROM txn_times GROUP BY receipt_id HAVING count(*) >= 2
