WITH steps AS (
    SELECT window_id, count(*) FILTER (node_no = 0) AS n_trees,
           avg(class_shares[2]) FILTER (node_no = 0) AS baseline,
           avg(class_shares[2]) FILTER (left_no = -1) AS probability_1,
           list({feature: asked_feature, gain: gain}) AS credits
    FROM {{window_paths}} WHERE model_name = 'narrow_v1'
    GROUP BY window_id
), parts AS (
    SELECT *, [list_sum([if(c.feature = n, c.gain, 0) FOR c IN credits]) / n_trees FOR n IN range(1, 13)]
              AS contributions
    FROM steps
), sized AS (
    SELECT *, [abs(part) FOR part IN contributions] AS sizes FROM parts
)
SELECT window_id, baseline, contributions, probability_1, list_position(sizes, list_max(sizes)) AS top_feature
FROM sized
