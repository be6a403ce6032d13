WITH judged AS (
    SELECT model_name, count(*) AS n, sum(correct) AS n_right, list_max(map_values(histogram(activity))) AS n_commonest
    FROM {{judged_log}} GROUP BY model_name
)
SELECT model_name, n_rows, coalesce(n, 0) AS n_judged, coalesce(n_right, 0)::BIGINT AS n_correct,
       n_right / n AS accuracy, n_commonest / n AS majority_share
FROM (SELECT model_name, count(*) AS n_rows FROM score_log GROUP BY model_name) LEFT JOIN judged USING (model_name)
