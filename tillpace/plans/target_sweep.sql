-- Share of transactions within 60, 90 and 120 seconds per staff member.
SELECT staff, t.target_seconds,
       round_even(100.0 * count_if(coalesce(txn_seconds <= t.target_seconds, false)) / count(*) * 10, 0) / 10 AS pct_within
FROM f_tx, (VALUES (60), (90), (120)) AS t(target_seconds)
GROUP BY staff, t.target_seconds
