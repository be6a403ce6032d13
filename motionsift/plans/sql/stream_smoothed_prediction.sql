SELECT message_id, subject_id, tstamp, prediction, count(*) OVER context AS n_context,
       sum(votes) OVER context / sum(n_trees) OVER context AS smoothed_probability,
       (smoothed_probability > 0.5)::INT AS smoothed_prediction
FROM {{timely_messages}}
WINDOW context AS (PARTITION BY subject_id ORDER BY epoch_us(tstamp) RANGE 10000000 PRECEDING)
