-- Staff with loyalty sign-ups but no counted transactions.
SELECT a.staff, a.acquisitions, a.fee_total FROM s_acq a
WHERE a.staff NOT IN (SELECT staff FROM s_speed)
