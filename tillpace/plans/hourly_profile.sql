-- Volume, speed and loyalty receipts per hour of day.
, x_h AS (
  SELECT hour, count(*) AS txns, avg(CAST(txn_seconds AS DECIMAL(38,6)))::DOUBLE AS avg_seconds,
         round_even(100.0 * count_if(coalesce(txn_seconds <= 90, false)) / count(*) * 10, 0) / 10 AS pct_within_target
  FROM f_tx WHERE hour IS NOT NULL GROUP BY hour
), x_ha AS (
  SELECT hour(fee_at) AS hour, count(DISTINCT receipt) AS acq
  FROM x_fee_kept WHERE is_ff AND fee_at IS NOT NULL GROUP BY 1
)
SELECT CAST(hour AS INTEGER) AS hour, coalesce(txns, 0) AS txns, avg_seconds, pct_within_target,
       coalesce(acq, 0) AS acquisitions,
       CASE WHEN coalesce(txns, 0) > 0 THEN round_even(coalesce(acq, 0) / txns * 100.0 * 1000, 0) / 1000 END AS acq_per_100
FROM x_h FULL OUTER JOIN x_ha USING (hour)
