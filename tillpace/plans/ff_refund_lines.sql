-- Negative loyalty-fee lines per staff member.
SELECT staff, count(*) AS refund_lines, sum(CAST(cash_value AS DECIMAL(38,6)))::DOUBLE AS refund_total,
       count(DISTINCT receipt) AS refund_receipts
FROM x_fee_kept WHERE is_ff AND cash_value < 0 GROUP BY staff
