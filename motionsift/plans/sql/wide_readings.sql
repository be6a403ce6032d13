-- Every row of both wide tables, with its features as a list.
SELECT *, len([x FOR x IN features IF isfinite(x)]) = 561 AS scorable
FROM (
    SELECT source_table, row_id, subject_id, activity, list_value(*COLUMNS('^f[0-9]{3}$')) AS features
    FROM (SELECT 'wide_train' AS source_table, * FROM wide_train UNION ALL SELECT 'wide_test', * FROM wide_test)
)
