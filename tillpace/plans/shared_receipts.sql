-- Loyalty receipts credited to two or more staff texts.
SELECT receipt, count(DISTINCT staff) AS staff_count, list_sort(list_distinct(list(staff))) AS staff
FROM x_fee_kept WHERE is_ff AND receipt IS NOT NULL
GROUP BY receipt HAVING count(DISTINCT staff) >= 2
