SELECT to_timestamp((floor(epoch(arrived_at) / 900) - steps_back) * 900) AS window_start,
       count(*) FILTER (prediction = 1 AND activity = 1) AS true_positives,
       count(*) FILTER (prediction = 1 AND activity = 0) AS false_positives,
       count(*) FILTER (prediction = 0 AND activity = 0) AS true_negatives,
       count(*) FILTER (prediction = 0 AND activity = 1) AS false_negatives,
       avg((prediction = activity)::INT) AS accuracy
FROM (SELECT *, unnest(range(4)) AS steps_back FROM {{scored_messages}})
WHERE model_name = 'narrow_v1' AND activity IN (0, 1)
GROUP BY window_start
