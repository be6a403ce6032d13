-- The scored messages of known wearers whose phone's clock is within ten minutes of the broker's.
SELECT * FROM {{scored_messages}}
WHERE model_name = 'narrow_v1' AND subject_id IS NOT NULL
  AND abs(epoch_us(tstamp) - epoch_us(arrived_at)) <= 600000000
