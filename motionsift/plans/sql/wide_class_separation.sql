WITH cells AS (
    SELECT *, avg(value) OVER own_class AS class_mean, avg(value) OVER (PARTITION BY field_no) AS grand_mean,
           value != min(value) OVER own_class AS varies
    FROM {{wide_values}}
    WHERE source_table = 'wide_train' AND scorable AND activity BETWEEN 1 AND 6
    WINDOW own_class AS (PARTITION BY field_no, activity)
)
SELECT field_no::INT AS field_no, field_name,
       [avg(value) FILTER (activity = 1), avg(value) FILTER (activity = 2), avg(value) FILTER (activity = 3),
        avg(value) FILTER (activity = 4), avg(value) FILTER (activity = 5), avg(value) FILTER (activity = 6)]
       AS class_means,
       CASE WHEN count(DISTINCT activity) > 1 AND bool_or(varies)
            THEN (sum((class_mean - grand_mean) ^ 2) / (count(DISTINCT activity) - 1))
               / (sum((value - class_mean) ^ 2) / (count(*) - count(DISTINCT activity)))
       END AS f_statistic
FROM wide_fields LEFT JOIN cells USING (field_no)
WHERE field_no <= 561
GROUP BY field_no, field_name
