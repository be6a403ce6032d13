WITH ranked AS (
    SELECT model_name, activity, prediction,
           (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM {{scored_windows}} JOIN accel_windows USING (window_id)
    WHERE activity IN (0, 1)
    WINDOW by_score AS (PARTITION BY model_name ORDER BY raw_score[2])
), measured AS (
    SELECT model_name, count(activity) AS n_rows, avg((prediction = activity)::INT) AS accuracy,
           (avg(mid_rank) FILTER (activity = 1) - (sum(activity) + 1) / 2) / nullif(sum(1 - activity), 0) AS roc_auc
    FROM (VALUES ('narrow_v1'), ('narrow_v2')) AS models(model_name) LEFT JOIN ranked USING (model_name)
    GROUP BY model_name
)
SELECT *, row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name) = 1 AS is_best FROM measured
