-- Completion-time header and missing columns per export.
SELECT export_id, completion_header, missing_columns FROM x_export_time
