WITH classes AS (
    SELECT model_name, activity AS class_no,
           (sum(n_rows) OVER (PARTITION BY model_name, activity))::BIGINT AS n_actual,
           (sum(n_rows) OVER (PARTITION BY model_name, prediction))::BIGINT AS n_predicted,
           n_rows AS n_correct
    FROM {{confusion_matrix}}
    QUALIFY activity = prediction
)
SELECT *, if(n_predicted = 0, 0, n_correct / n_predicted) AS class_precision,
       if(n_actual = 0, 0, n_correct / n_actual) AS class_recall,
       2 * n_correct / (n_actual + n_predicted) AS f1,
       avg(f1) OVER whole AS macro_f1,
       sum(f1 * n_actual) OVER whole / sum(n_actual) OVER whole AS weighted_f1
FROM classes
WINDOW whole AS (PARTITION BY model_name)
