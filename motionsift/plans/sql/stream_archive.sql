SELECT message_id, subject_id, timezone('UTC', arrived_at)::DATE AS arrival_day, decoded.* EXCLUDE (message_id)
FROM accel_messages JOIN {{accel_message_decode}} AS decoded USING (message_id)
WHERE COLUMNS('^ax[0-9]+$') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subject_id, payload ORDER BY arrived_at, message_id) = 1
