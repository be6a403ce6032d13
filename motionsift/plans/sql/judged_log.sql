-- The logged predictions that have a label to be judged by.
SELECT *, (prediction = activity)::INT AS correct FROM score_log WHERE prediction IS NOT NULL AND activity >= 0
