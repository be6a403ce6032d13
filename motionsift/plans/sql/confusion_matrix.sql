WITH counts AS (
    SELECT model_name, activity, prediction, count(*) AS n FROM {{judged_log}} GROUP BY ALL
), classes AS (
    SELECT DISTINCT model_name, unnest([activity, prediction]) FROM counts
)
SELECT model_name, activity, prediction, coalesce(n, 0) AS n_rows,
       n_rows / sum(n) OVER (PARTITION BY model_name, activity) AS share_of_activity
FROM classes AS actual(model_name, activity)
JOIN classes AS predicted(model_name, prediction) USING (model_name)
LEFT JOIN counts USING (model_name, activity, prediction)
