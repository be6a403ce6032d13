WITH steps AS (
    SELECT field_no,
           count(*) FILTER (source_table = 'wide_train') OVER whole AS train,
           count(*) FILTER (source_table = 'wide_test') OVER whole AS test,
           count(*) FILTER (source_table = 'wide_train') OVER upwards / nullif(train, 0)
             - count(*) FILTER (source_table = 'wide_test') OVER upwards / nullif(test, 0) AS gap
    FROM {{wide_values}} WHERE isfinite(value)
    WINDOW whole AS (PARTITION BY field_no), upwards AS (PARTITION BY field_no ORDER BY value)
)
SELECT field_no::INT AS field_no, field_name, coalesce(max(train), 0) AS n_train, coalesce(max(test), 0) AS n_test,
       max(abs(gap)) AS ks_distance
FROM wide_fields LEFT JOIN steps USING (field_no)
WHERE field_no <= 561
GROUP BY field_no, field_name
