-- Data-quality counts per accepted fee workbook.
, x_rep AS (
  SELECT l.*, l.sheet = 'Report' AS rep FROM fee_lines l WHERE l.file_id IN (SELECT file_id FROM x_fee_ok)
), x_fv AS (
  SELECT file_id, count_if(rep) AS report_rows, count_if(NOT rep) AS other_sheet_rows,
         count_if(rep AND receipt_id IS NULL) AS null_receipt,
         count_if(rep AND fee_donation_name IS NULL) AS null_fee_name,
         count_if(rep AND transaction_date IS NULL) AS null_fee_at,
         count_if(rep AND budtender IS NULL) AS null_staff,
         count_if(rep AND NOT coalesce(isfinite(cash_value), false)) AS bad_cash,
         count_if(rep AND coalesce(isfinite(cash_value) AND cash_value < 0, false)) AS negative_cash,
         count_if(rep AND coalesce(contains(lower(fee_donation_name), 'frequent flyer'), false)) AS ff_lines
  FROM x_rep GROUP BY file_id
), x_fd AS (
  SELECT file_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM x_rep WHERE rep) GROUP BY file_id
)
SELECT f.file_id, coalesce(report_rows, 0) AS report_rows, coalesce(other_sheet_rows, 0) AS other_sheet_rows,
       coalesce(null_receipt, 0) AS null_receipt, coalesce(null_fee_name, 0) AS null_fee_name,
       coalesce(null_fee_at, 0) AS null_fee_at, coalesce(null_staff, 0) AS null_staff,
       coalesce(bad_cash, 0) AS bad_cash, coalesce(negative_cash, 0) AS negative_cash,
       coalesce(ff_lines, 0) AS ff_lines, coalesce(report_rows, 0) - coalesce(distinct_rows, 0) AS repeated
FROM x_fee_ok f LEFT JOIN x_fv USING (file_id) LEFT JOIN x_fd USING (file_id)
