-- What each tree of the wide forest gives each class, for every scorable test row.
WITH RECURSIVE cells AS (
    SELECT * FROM {{wide_values}} WHERE source_table = 'wide_test' AND scorable
), nodes AS (
    SELECT * FROM forest_nodes WHERE model_name = 'wide_v1'
), paths AS (
    SELECT row_id, activity, nodes.* FROM cells JOIN nodes ON field_no = 1 AND node_no = 0
    UNION ALL
    SELECT paths.row_id, paths.activity, child.*
    FROM paths
    JOIN cells ON cells.row_id = paths.row_id AND field_no = paths.feature_no
    JOIN nodes AS child
      ON child.tree_no = paths.tree_no AND child.node_no = if(value <= paths.split_value, paths.left_no, paths.right_no)
)
SELECT row_id, activity, tree_no, (generate_subscripts(class_shares, 1) - 1)::INT AS class_no,
       unnest(class_shares) AS share
FROM paths WHERE left_no = -1
