-- Distinct peak-hour receipts of any fee per staff member.
SELECT staff, peak_receipts FROM s_peak_any
