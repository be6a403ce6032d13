WITH points AS (
    SELECT *, tpr - lag(tpr, 1, 0) OVER (PARTITION BY model_name ORDER BY threshold DESC) AS gain,
           2 * true_positives
             / (true_positives + false_positives + max(true_positives) OVER (PARTITION BY model_name)) AS f1
    FROM {{threshold_curve}} WHERE tpr IS NOT NULL
)
SELECT model_name, threshold, f1, precision_at, tpr AS recall_at,
       coalesce(arg_min(f1, threshold) FILTER (threshold > 0.5) OVER whole, 0) AS default_f1,
       sum(precision_at * gain) OVER whole AS average_precision
FROM points
WINDOW whole AS (PARTITION BY model_name)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1
