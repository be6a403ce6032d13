WITH classes AS (
    SELECT row_id, class_no, sum(share) / count(*) AS p FROM {{wide_test_votes}} GROUP BY row_id, class_no
), scores AS (
    SELECT row_id, list(p ORDER BY class_no) AS probability, first(class_no ORDER BY p DESC, class_no) AS prediction
    FROM classes GROUP BY row_id
)
SELECT row_id, activity, probability, prediction FROM wide_test LEFT JOIN scores USING (row_id)
