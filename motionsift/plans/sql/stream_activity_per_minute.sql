SELECT subject_id, date_trunc('minute', tstamp) AS minute_start, count(*) AS n_messages,
       count(*) FILTER (prediction = 1) AS n_moving, avg(probability[2]) AS mean_probability
FROM {{timely_messages}}
GROUP BY ALL
