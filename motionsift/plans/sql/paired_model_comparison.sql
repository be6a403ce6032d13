WITH verdicts AS (SELECT DISTINCT reading_id, model_name, prediction, correct FROM {{judged_log}})
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
       count(*) FILTER (a.correct + b.correct = 2) AS both_right,
       count(*) FILTER (a.correct > b.correct) AS only_a_right,
       count(*) FILTER (a.correct < b.correct) AS only_b_right,
       count(*) FILTER (a.correct + b.correct = 0) AS both_wrong,
       avg((a.prediction = b.prediction)::INT) AS agreement,
       pow(only_a_right - only_b_right, 2) / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM verdicts AS a JOIN verdicts AS b ON a.reading_id = b.reading_id AND a.model_name < b.model_name
GROUP BY model_a, model_b
