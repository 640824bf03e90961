-- Parsed fee lines occurring two or more times.
SELECT receipt, fee_name, fee_at, cash_value, staff, count(*) AS copies, count(DISTINCT file_id) AS files
FROM p_fee GROUP BY receipt, fee_name, fee_at, cash_value, staff HAVING count(*) >= 2
