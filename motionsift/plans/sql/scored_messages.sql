-- Every scorable narrow message, once for each narrow forest.
WITH RECURSIVE messages AS (
    SELECT * FROM {{decoded_messages}} WHERE scorable
), paths AS (
    SELECT message_id, features, node.*
    FROM messages JOIN forest_nodes AS node ON node_no = 0 AND model_name LIKE 'narrow%'
    UNION ALL
    SELECT message_id, features, child.*
    FROM paths JOIN forest_nodes AS child
      ON child.model_name = paths.model_name AND child.tree_no = paths.tree_no
     AND child.node_no = if(features[paths.feature_no] <= paths.split_value, paths.left_no, paths.right_no)
), scores AS (
    SELECT message_id, model_name, sum(class_shares[2]) AS votes, count(*) AS n_trees,
           [sum(class_shares[1]) / n_trees, votes / n_trees] AS probability,
           (votes > sum(class_shares[1]))::INT AS prediction
    FROM paths WHERE left_no = -1
    GROUP BY message_id, model_name
)
SELECT * FROM messages JOIN scores USING (message_id)
