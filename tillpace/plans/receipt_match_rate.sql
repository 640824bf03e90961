-- Loyalty receipts per staff member matched to a counted transaction receipt.
, x_sales AS (
  SELECT DISTINCT regexp_replace(receipt_id, '^[@WS@]+|[@WS@]+$', '', 'g') AS receipt FROM f_tx
), x_credited AS (
  SELECT DISTINCT staff, receipt FROM x_fee_kept WHERE is_ff AND receipt IS NOT NULL
), x_rm AS (
  SELECT c.staff, count(*) AS acquisitions, count(s.receipt) AS matched
  FROM x_credited c LEFT JOIN x_sales s USING (receipt) GROUP BY c.staff
)
SELECT staff, acquisitions, matched, acquisitions - matched AS unmatched,
       round_even(matched / acquisitions * 10000, 0) / 10000 AS match_rate
FROM x_rm
