WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM {{two_class_scores}}
    WINDOW by_score AS (PARTITION BY model_name ORDER BY score)
)
SELECT model_name, count(*) FILTER (activity = 1) AS n_positive, count(*) FILTER (activity = 0) AS n_negative,
       (avg(mid_rank) FILTER (activity = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS roc_auc
FROM ranked
GROUP BY model_name
