-- Normalised names with several raw spellings.
, x_raw AS (
  SELECT coalesce(transaction_by, 'nan') AS raw, 1 AS tx, 0 AS fee FROM txn_times
  UNION ALL
  SELECT coalesce(budtender, 'nan'), 0, 1 FROM fee_lines
), x_sp AS (
  SELECT raw, list_transform([raw], @NORM@)[1] AS normalized, sum(tx) AS tx_rows, sum(fee) AS fee_rows
  FROM x_raw GROUP BY raw
)
SELECT normalized, count(*) AS spellings, sum(tx_rows)::BIGINT AS tx_rows, sum(fee_rows)::BIGINT AS fee_rows,
       arg_min(raw, (-tx_rows, raw)) AS top_spelling
FROM x_sp GROUP BY normalized HAVING count(*) >= 2
