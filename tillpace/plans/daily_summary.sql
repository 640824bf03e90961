-- Transactions, active staff, speed and loyalty receipts per calendar day.
, x_d AS (
  SELECT CAST(completed_at AS DATE) AS day, count(*) AS txns, count(DISTINCT staff) AS staff,
         avg(CAST(txn_seconds AS DECIMAL(38,6)))::DOUBLE AS avg_seconds,
         round_even(100.0 * count_if(coalesce(txn_seconds <= 90, false)) / count(*) * 10, 0) / 10 AS pct_within_target
  FROM f_tx WHERE completed_at IS NOT NULL GROUP BY 1
), x_da AS (
  SELECT CAST(fee_at AS DATE) AS day, count(DISTINCT receipt) AS acq
  FROM x_fee_kept WHERE is_ff AND fee_at IS NOT NULL GROUP BY 1
)
SELECT day, coalesce(txns, 0) AS txns, coalesce(staff, 0) AS staff, avg_seconds, pct_within_target,
       coalesce(acq, 0) AS acquisitions
FROM x_d FULL OUTER JOIN x_da USING (day)
