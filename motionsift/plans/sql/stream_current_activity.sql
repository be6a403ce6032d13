SELECT subject_id, message_id, tstamp, probability[2] AS probability_1, prediction,
       count(*) OVER (PARTITION BY subject_id) AS n_messages
FROM {{scored_messages}}
WHERE model_name = 'narrow_v1' AND subject_id IS NOT NULL AND tstamp <= arrived_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY tstamp DESC, message_id DESC) = 1
