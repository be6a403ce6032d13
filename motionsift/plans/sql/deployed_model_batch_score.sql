SELECT window_id, activity, raw_score, probability, prediction
FROM accel_windows LEFT JOIN (SELECT * FROM {{scored_windows}} WHERE model_name = 'narrow_v1') USING (window_id)
