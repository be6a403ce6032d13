-- The logged scores of two-class models that have a label.
SELECT *, probability[2] AS score
FROM score_log
WHERE activity IN (0, 1) AND len(probability) = 2 AND isfinite(probability[1]) AND isfinite(probability[2])
