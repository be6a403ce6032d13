SELECT DISTINCT model_name, score AS threshold,
       (sum(activity) OVER downwards)::BIGINT AS true_positives,
       (sum(1 - activity) OVER downwards)::BIGINT AS false_positives,
       true_positives / nullif(sum(activity) OVER whole, 0) AS tpr,
       false_positives / nullif(sum(1 - activity) OVER whole, 0) AS fpr,
       true_positives / (true_positives + false_positives) AS precision_at
FROM {{two_class_scores}}
WINDOW whole AS (PARTITION BY model_name), downwards AS (PARTITION BY model_name ORDER BY score DESC)
