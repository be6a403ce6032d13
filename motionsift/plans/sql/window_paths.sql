-- Every node that a scorable window visits in the narrow forests, with the step that led there.
WITH RECURSIVE paths AS (
    SELECT window_id, features, 0::BIGINT AS asked_feature, 0::DOUBLE AS gain, node.*
    FROM {{narrow_readings}} JOIN forest_nodes AS node ON scorable AND node_no = 0 AND model_name LIKE 'narrow%'
    UNION ALL
    SELECT window_id, features, paths.feature_no, child.class_shares[2] - paths.class_shares[2], child.*
    FROM paths JOIN forest_nodes AS child
      ON child.model_name = paths.model_name AND child.tree_no = paths.tree_no
     AND child.node_no = if(features[paths.feature_no] <= paths.split_value, paths.left_no, paths.right_no)
)
SELECT * FROM paths
