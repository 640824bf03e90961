-- Typed lines of accepted fee workbooks.
SELECT file_id, receipt, fee_name, fee_at, cash_value, staff, is_ff, hour FROM p_fee
