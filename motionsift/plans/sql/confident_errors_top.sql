WITH errors AS (
    SELECT DISTINCT *, probability[prediction::BIGINT + 1] AS confidence
    FROM {{judged_log}} WHERE correct = 0 AND prediction >= 0
)
SELECT model_name, activity,
       (row_number() OVER (PARTITION BY model_name, activity ORDER BY confidence DESC, reading_id))::INT AS error_rank,
       reading_id, subject_id, prediction, confidence
FROM errors WHERE isfinite(confidence)
QUALIFY error_rank <= 20
