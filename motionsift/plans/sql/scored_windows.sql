-- Every scorable window, once for each narrow forest.
SELECT window_id, model_name, [sum(class_shares[1]), sum(class_shares[2])] AS raw_score,
       [raw_score[1] / count(*), raw_score[2] / count(*)] AS probability,
       (raw_score[2] > raw_score[1])::INT AS prediction
FROM {{window_paths}} WHERE left_no = -1
GROUP BY window_id, model_name
