-- Shared steps of the scorecard in DuckDB SQL over the raw tables tx_exports, txn_times,
-- fee_files, fee_lines and exclusion_lists: typed transactions, channel rules, former
-- staff, accepted fee lines, speed and sign-up summaries, quartiles and both scorecards.
-- @EXCLUDED@ is replaced by a query of normalised former-staff names (column name) and
-- @PEAK_HOURS@ by the comma-separated peak hours.
WITH
x_export_header AS (
  SELECT export_id,
         list_transform(coalesce(header, []::VARCHAR[]),
           lambda h: regexp_replace(h, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS th
  FROM tx_exports
),
x_export_time AS (
  SELECT export_id,
         CASE WHEN list_contains(th, 'TransactionCompleted') THEN 'TransactionCompleted'
              WHEN list_contains(th, 'Transaction Completed') THEN 'Transaction Completed'
              WHEN list_contains(th, 'Transaction_Completed') THEN 'Transaction_Completed'
              WHEN list_contains(th, 'CompletedAt') THEN 'CompletedAt' END AS completion_header,
         list_filter(['TransactionBy', 'TransactionTime', 'OrderType', 'OrderSource', 'OrderMethod'],
           lambda c: NOT list_contains(th, c)) AS missing_columns
  FROM x_export_header
),
x_tx_text AS (
  SELECT t.*, e.completion_header,
         regexp_replace(t.transaction_time, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS dur_text,
         t.transaction_completed AS time_text
  FROM txn_times t LEFT JOIN x_export_time e USING (export_id)
),
x_tx_num AS (
  SELECT *,
         CASE WHEN regexp_full_match(dur_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(dur_text AS DOUBLE) END AS dur0
  FROM x_tx_text
),
x_tx_time AS (
  SELECT *, CASE
              WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
                THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]')
                THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%S')
              WHEN regexp_full_match(time_text, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                THEN try_strptime(time_text, '%m/%d/%Y %H:%M')
              WHEN regexp_full_match(time_text, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-5][0-9] [AaPp][Mm]')
                THEN try_strptime(time_text, '%m/%d/%Y %I:%M:%S %p') END AS time_parsed
  FROM x_tx_num
),
p_tx AS (
  SELECT export_id, receipt_id,
         coalesce(transaction_by, 'nan') AS staff,
         CASE WHEN isfinite(dur0) THEN dur0 END AS duration_min,
         CASE WHEN isfinite(dur0) THEN dur0 END * 60.0 AS txn_seconds,
         CASE WHEN completion_header IS NOT NULL THEN time_parsed END AS completed_at,
         order_type, order_source, order_method
  FROM x_tx_time
),
p_tx_h AS (
  SELECT *, hour(completed_at) AS hour FROM p_tx
),
x_chan_flags AS (
  SELECT *,
         coalesce(contains(lower(order_type), 'delivery'), false) AS is_delivery,
         (coalesce(regexp_matches(order_source, '(?i)non[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*stop'), false)
          OR coalesce(regexp_matches(order_type, '(?i)non[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*stop'), false)
          OR coalesce(regexp_matches(order_method, '(?i)non[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*stop'), false)) AS is_nonstop,
         coalesce(contains(lower(order_type), 'in-store'), false) AS in_store
  FROM p_tx_h
),
x_chan AS (
  SELECT * FROM x_chan_flags WHERE NOT is_delivery AND NOT is_nonstop
),
x_any_in_store AS (
  SELECT count_if(in_store) > 0 AS any_in_store,
         count_if(in_store) AS in_store_rows,
         count_if(NOT in_store) AS other_rows
  FROM x_chan
),
x_norm_tx AS (
  SELECT c.*,
         regexp_replace(regexp_replace(lower(regexp_replace(staff, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
           '[^\p{L}\p{N}_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'),
           '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS norm_staff
  FROM x_chan c, x_any_in_store a
  WHERE c.in_store OR NOT a.any_in_store
),
x_current_list AS (
  SELECT former_staff FROM exclusion_lists
  WHERE version = (SELECT max(version) FROM exclusion_lists)
),
x_current_names AS (
  SELECT DISTINCT
         regexp_replace(regexp_replace(lower(regexp_replace(coalesce(n, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
           '[^\p{L}\p{N}_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'),
           '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS name
  FROM (SELECT unnest(former_staff) AS n FROM x_current_list)
),
x_excluded AS (
  @EXCLUDED@
),
f_tx AS (
  SELECT export_id, receipt_id, staff, txn_seconds, completed_at, hour,
         order_type, order_source, order_method,
         coalesce(hour IN (@PEAK_HOURS@), false) AS is_peak
  FROM x_norm_tx
  WHERE norm_staff NOT IN (SELECT name FROM x_excluded)
),
x_speed_raw AS (
  SELECT staff, count(*) AS txns, avg(CAST(txn_seconds AS DECIMAL(38,6)))::DOUBLE AS avg_seconds,
         100.0 * count_if(coalesce(txn_seconds <= 90, false)) / count(*) AS raw_pct
  FROM f_tx GROUP BY staff
),
x_peak_speed_raw AS (
  SELECT staff, count(*) AS txns, avg(CAST(txn_seconds AS DECIMAL(38,6)))::DOUBLE AS avg_seconds,
         100.0 * count_if(coalesce(txn_seconds <= 90, false)) / count(*) AS raw_pct
  FROM f_tx WHERE is_peak GROUP BY staff
),
s_speed AS (
  SELECT staff, txns, avg_seconds,
         CASE WHEN avg_seconds IS NULL THEN ''
              ELSE printf('%d:%02d', floor(avg_seconds / 60)::BIGINT,
                          floor(avg_seconds - 60 * floor(avg_seconds / 60))::BIGINT) END AS avg_mmss,
         round_even(raw_pct * 10, 0) / 10 AS pct_within_target,
         CASE WHEN txns < 30 THEN 'Gray'
              WHEN avg_seconds <= 90 OR raw_pct >= 70 THEN 'Green'
              WHEN (avg_seconds > 90 AND avg_seconds <= 120) OR (raw_pct >= 50 AND raw_pct < 70) THEN 'Yellow'
              ELSE 'Red' END AS speed_tier
  FROM x_speed_raw
),
s_peak_speed AS (
  SELECT staff, txns, avg_seconds,
         CASE WHEN avg_seconds IS NULL THEN ''
              ELSE printf('%d:%02d', floor(avg_seconds / 60)::BIGINT,
                          floor(avg_seconds - 60 * floor(avg_seconds / 60))::BIGINT) END AS avg_mmss,
         round_even(raw_pct * 10, 0) / 10 AS pct_within_target,
         CASE WHEN txns < 30 THEN 'Gray'
              WHEN avg_seconds <= 90 OR raw_pct >= 70 THEN 'Green'
              WHEN (avg_seconds > 90 AND avg_seconds <= 120) OR (raw_pct >= 50 AND raw_pct < 70) THEN 'Yellow'
              ELSE 'Red' END AS speed_tier
  FROM x_peak_speed_raw
),
x_fee_ok AS (
  SELECT file_id FROM fee_files
  WHERE head_hex = '504b0304' AND bytes <> 0
    AND list_contains(sheets, 'Report')
    AND list_contains(coalesce(report_header, []::VARCHAR[]), 'TransactionDate')
    AND list_contains(coalesce(report_header, []::VARCHAR[]), 'CashValue')
    AND list_contains(coalesce(report_header, []::VARCHAR[]), 'Budtender')
),
p_fee AS (
  SELECT l.file_id,
         regexp_replace(regexp_replace(l.receipt_id, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\.0$', '') AS receipt,
         l.fee_donation_name AS fee_name,
         l.transaction_date AS fee_at,
         CASE WHEN isfinite(l.cash_value) THEN l.cash_value END AS cash_value,
         coalesce(l.budtender, 'nan') AS staff,
         coalesce(contains(lower(l.fee_donation_name), 'frequent flyer'), false) AS is_ff,
         hour(l.transaction_date) AS hour
  FROM fee_lines l
  WHERE l.sheet = 'Report' AND l.file_id IN (SELECT file_id FROM x_fee_ok)
),
x_fee_norm AS (
  SELECT *,
         regexp_replace(regexp_replace(lower(regexp_replace(staff, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
           '[^\p{L}\p{N}_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'),
           '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS norm_staff,
         coalesce(hour IN (@PEAK_HOURS@), false) AS is_peak
  FROM p_fee
),
x_fee_kept AS (
  SELECT * FROM x_fee_norm WHERE norm_staff NOT IN (SELECT name FROM x_excluded)
),
s_acq AS (
  SELECT staff, count(DISTINCT receipt) AS acquisitions,
         coalesce(sum(cash_value), 0.0) AS fee_total,
         min(fee_at) AS first_fee_at, max(fee_at) AS last_fee_at
  FROM x_fee_kept WHERE is_ff GROUP BY staff
),
s_peak_acq AS (
  SELECT staff, count(DISTINCT receipt) AS peak_acquisitions
  FROM x_fee_kept WHERE is_ff AND is_peak GROUP BY staff
),
s_peak_any AS (
  SELECT staff, count(DISTINCT receipt) AS peak_receipts
  FROM x_fee_kept WHERE is_peak GROUP BY staff
),
x_overall_rates AS (
  SELECT s.staff, s.txns, s.avg_mmss, s.pct_within_target, s.speed_tier,
         coalesce(a.acquisitions, 0) AS acquisitions,
         round_even(coalesce(a.acquisitions, 0) / s.txns * 100.0 * 1000, 0) / 1000 AS acq_per_100,
         round_even(coalesce(a.acquisitions, 0) / s.txns * 10000, 0) / 10000 AS conversion_rate
  FROM s_speed s LEFT JOIN s_acq a USING (staff)
),
s_thresholds AS (
  SELECT coalesce(quantile_cont(acq_per_100, 0.25), 0.0) AS p25,
         coalesce(quantile_cont(acq_per_100, 0.75), 0.0) AS p75,
         count(*) AS eligible_staff
  FROM x_overall_rates WHERE txns >= 30
),
s_overall AS (
  SELECT r.*,
         CASE WHEN r.acq_per_100 IS NULL THEN 'Low' WHEN r.acq_per_100 >= t.p75 THEN 'High'
              WHEN r.acq_per_100 < t.p25 THEN 'Low' ELSE 'Mid' END AS acq_tier
  FROM x_overall_rates r, s_thresholds t
),
x_peak_rates AS (
  SELECT s.staff, s.txns, s.avg_mmss, s.pct_within_target, s.speed_tier,
         coalesce(a.peak_acquisitions, 0) AS acquisitions,
         round_even(coalesce(a.peak_acquisitions, 0) / s.txns * 100.0 * 1000, 0) / 1000 AS acq_per_100,
         round_even(coalesce(a.peak_acquisitions, 0) / s.txns * 10000, 0) / 10000 AS conversion_rate
  FROM s_peak_speed s LEFT JOIN s_peak_acq a USING (staff)
),
s_peak AS (
  SELECT r.*,
         CASE WHEN r.acq_per_100 IS NULL THEN 'Low' WHEN r.acq_per_100 >= t.p75 THEN 'High'
              WHEN r.acq_per_100 < t.p25 THEN 'Low' ELSE 'Mid' END AS acq_tier
  FROM x_peak_rates r, s_thresholds t
)
