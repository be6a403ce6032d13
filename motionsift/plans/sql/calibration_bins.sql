WITH bins AS (
    SELECT model_name, least(floor(10 * list_max(probability)), 9)::INT AS bin_no, count(*) AS n_rows,
           avg(list_max(probability)) AS mean_confidence, avg(correct) AS accuracy
    FROM {{judged_log}}
    WHERE len(probability) > 0 AND len([p FOR p IN probability IF p BETWEEN 0 AND 1]) = len(probability)
    GROUP BY ALL
)
SELECT *, sum(n_rows * abs(accuracy - mean_confidence)) OVER whole / sum(n_rows) OVER whole AS calibration_error
FROM bins
WINDOW whole AS (PARTITION BY model_name)
