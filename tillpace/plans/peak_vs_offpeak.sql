-- Mean service time in peak versus other hours per staff member.
, x_pv AS (
  SELECT staff,
         count_if(is_peak) AS peak_txns,
         count_if(hour IS NOT NULL AND NOT is_peak) AS offpeak_txns,
         count_if(hour IS NULL) AS untimed_txns,
         avg(CASE WHEN is_peak THEN CAST(txn_seconds AS DECIMAL(38,6)) END)::DOUBLE AS peak_avg_seconds,
         avg(CASE WHEN hour IS NOT NULL AND NOT is_peak THEN CAST(txn_seconds AS DECIMAL(38,6)) END)::DOUBLE AS offpeak_avg_seconds
  FROM f_tx GROUP BY staff
)
SELECT staff, peak_txns, offpeak_txns, untimed_txns, peak_avg_seconds, offpeak_avg_seconds,
       peak_avg_seconds - offpeak_avg_seconds AS delta_seconds
FROM x_pv
