-- Normalised names of the latest former-staff list.
SELECT (SELECT max(version) FROM exclusion_lists) AS version, name FROM x_current_names
