-- Monthly speed tier per staff member and its direction against the month before.
, x_m AS (
  SELECT date_trunc('month', completed_at)::DATE AS month, staff, count(*) AS txns,
         avg(CAST(txn_seconds AS DECIMAL(38,6)))::DOUBLE AS avg_seconds,
         100.0 * count_if(coalesce(txn_seconds <= 90, false)) / count(*) AS raw_pct
  FROM f_tx WHERE completed_at IS NOT NULL GROUP BY ALL
), x_mt AS (
  SELECT month, staff, txns,
         CASE WHEN txns < 30 THEN 'Gray'
              WHEN avg_seconds <= 90 OR raw_pct >= 70 THEN 'Green'
              WHEN (avg_seconds > 90 AND avg_seconds <= 120) OR (raw_pct >= 50 AND raw_pct < 70) THEN 'Yellow'
              ELSE 'Red' END AS speed_tier
  FROM x_m
), x_mr AS (
  SELECT a.month, a.staff, a.txns, a.speed_tier, b.speed_tier AS previous_tier,
         CASE a.speed_tier WHEN 'Red' THEN 1 WHEN 'Yellow' THEN 2 WHEN 'Green' THEN 3 END AS r_now,
         CASE b.speed_tier WHEN 'Red' THEN 1 WHEN 'Yellow' THEN 2 WHEN 'Green' THEN 3 END AS r_before
  FROM x_mt a LEFT JOIN x_mt b ON b.staff = a.staff AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
)
SELECT month, staff, txns, speed_tier, previous_tier,
       CASE WHEN speed_tier = 'Gray' OR previous_tier = 'Gray' OR previous_tier IS NULL THEN NULL
            WHEN r_now > r_before THEN 'up' WHEN r_now < r_before THEN 'down' ELSE 'flat' END AS progress
FROM x_mr
