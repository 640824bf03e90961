-- Loyalty sign-ups per staff member, former staff removed.
SELECT staff, acquisitions, fee_total, first_fee_at, last_fee_at FROM s_acq
