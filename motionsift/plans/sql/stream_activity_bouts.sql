WITH marked AS (
    SELECT *, coalesce(prediction != lag(prediction) OVER timeline
                       OR epoch_us(tstamp) - epoch_us(lag(tstamp) OVER timeline) > 30000000, true) AS starts_bout
    FROM {{timely_messages}}
    WINDOW timeline AS (PARTITION BY subject_id ORDER BY tstamp, message_id)
), numbered AS (
    SELECT *, sum(starts_bout::INT) OVER (PARTITION BY subject_id ORDER BY tstamp, message_id) AS bout_no FROM marked
)
SELECT max(message_id) FILTER (starts_bout) AS first_message_id, subject_id, prediction, min(tstamp) AS started_at,
       max(tstamp) AS ended_at, count(*) AS n_messages, avg(probability[2]) AS mean_probability
FROM numbered
GROUP BY subject_id, bout_no, prediction
