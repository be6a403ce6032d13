SELECT window_id, timezone('UTC', recorded_at)::DATE AS recorded_day, model_name,
       probability[2] AS probability_1, prediction
FROM {{scored_windows}} JOIN accel_windows USING (window_id)
WHERE model_name = if(recorded_day BETWEEN DATE '2025-03-10' AND DATE '2025-03-13', 'narrow_v2', 'narrow_v1')
