-- Distinct peak-hour loyalty receipts per staff member.
SELECT staff, peak_acquisitions FROM s_peak_acq
