SELECT * EXCLUDE (subject_id, recorded_at), count(*) OVER () AS n_rows FROM accel_windows ORDER BY window_id LIMIT 3
