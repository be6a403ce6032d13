WITH readings AS (
    SELECT 'accel_windows' AS source_table, activity, activity IN (0, 1) AS known, subject_id, scorable
    FROM {{narrow_readings}}
    UNION ALL
    SELECT source_table, activity, activity BETWEEN 1 AND 6, subject_id, scorable FROM {{wide_readings}}
)
SELECT source_table, activity, coalesce(known, false) AS label_ok, count(*) AS n_rows,
       count(*) FILTER (NOT scorable) AS n_bad_features, count(DISTINCT subject_id) AS n_subjects,
       count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS row_share
FROM readings
GROUP BY source_table, activity, known
