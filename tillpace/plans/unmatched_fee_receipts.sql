-- Loyalty receipts matching no transaction receipt.
SELECT receipt, staff, count(*) AS lines, min(fee_at) AS first_fee_at
FROM p_fee
WHERE is_ff AND receipt IS NOT NULL
  AND receipt NOT IN (SELECT regexp_replace(receipt_id, '^[@WS@]+|[@WS@]+$', '', 'g') FROM txn_times WHERE receipt_id IS NOT NULL)
GROUP BY receipt, staff
