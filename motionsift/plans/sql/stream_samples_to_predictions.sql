WITH RECURSIVE nodes AS (
    SELECT * FROM forest_nodes WHERE model_name = 'narrow_v1'
), paths AS (
    SELECT recording_id, first_sample, recorded_at, features, nodes.*
    FROM {{sample_windows}} JOIN nodes ON node_no = 0
    UNION ALL
    SELECT recording_id, first_sample, recorded_at, features, child.*
    FROM paths JOIN nodes AS child
      ON child.tree_no = paths.tree_no
     AND child.node_no = if(features[paths.feature_no] <= paths.split_value, paths.left_no, paths.right_no)
)
SELECT recording_id, first_sample, recorded_at, sum(class_shares[2]) / count(*) AS probability_1,
       (probability_1 > 0.5)::INT AS prediction
FROM paths WHERE left_no = -1
GROUP BY recording_id, first_sample, recorded_at
