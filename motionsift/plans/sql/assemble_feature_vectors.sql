SELECT window_id, features, activity FROM {{narrow_readings}} WHERE scorable
