WITH sums AS (
    SELECT *, sum(share) OVER (PARTITION BY row_id, class_no ORDER BY tree_no) AS votes
    FROM {{wide_test_votes}} WHERE activity BETWEEN 1 AND 6
), predictions AS (
    SELECT row_id, activity, tree_no, first(class_no ORDER BY votes DESC, class_no) AS prediction
    FROM sums GROUP BY ALL
), compared AS (
    SELECT *, arg_max(prediction, tree_no) OVER (PARTITION BY row_id) AS final FROM predictions
)
SELECT (tree_no + 1)::INT AS n_trees, count(row_id) AS n_rows, count(*) FILTER (prediction = activity) AS n_correct,
       n_correct / nullif(n_rows, 0) AS accuracy, count(*) FILTER (prediction != final) AS n_changed
FROM range(90) AS trees(tree_no) LEFT JOIN compared USING (tree_no)
GROUP BY tree_no
