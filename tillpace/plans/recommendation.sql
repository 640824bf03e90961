-- Coaching action code for columns speed_tier and acq_tier, as a DuckDB CASE expression.
CASE WHEN speed_tier = 'Gray' THEN 'monitor'
     WHEN speed_tier = 'Green' AND acq_tier = 'High' THEN 'mentor'
     WHEN speed_tier = 'Green' THEN 'pitch_more'
     WHEN speed_tier = 'Yellow' AND acq_tier = 'High' THEN 'trim_time'
     WHEN speed_tier = 'Yellow' THEN 'improve_both'
     WHEN speed_tier = 'Red' AND acq_tier = 'High' THEN 'speed_training'
     WHEN speed_tier = 'Red' THEN 'formal_plan'
     ELSE 'review' END
