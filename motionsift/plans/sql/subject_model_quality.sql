WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM {{two_class_scores}}
    WHERE subject_id IS NOT NULL AND prediction IS NOT NULL
    WINDOW by_score AS (PARTITION BY model_name, subject_id ORDER BY score)
)
SELECT model_name, subject_id, count(*) AS n_rows, count(*) FILTER (prediction = activity) / n_rows AS accuracy,
       (avg(mid_rank) FILTER (activity = 1) - (sum(activity) + 1) / 2) / nullif(sum(1 - activity), 0) AS roc_auc,
       rank() OVER (PARTITION BY model_name ORDER BY accuracy) AS worst_rank
FROM ranked
GROUP BY model_name, subject_id
