-- Every raw staff spelling with its normalised form and source.
, x_raw AS (
  SELECT coalesce(transaction_by, 'nan') AS raw, 1 AS in_tx, 0 AS in_fees FROM txn_times
  UNION ALL
  SELECT coalesce(budtender, 'nan'), 0, 1 FROM fee_lines
)
SELECT raw, list_transform([raw], @NORM@)[1] AS normalized,
       CASE WHEN max(in_tx) = 1 AND max(in_fees) = 1 THEN 'both'
            WHEN max(in_tx) = 1 THEN 'transactions' ELSE 'fees' END AS source
FROM x_raw GROUP BY raw
