WITH days AS (
    SELECT model_name, timezone('UTC', recorded_at)::DATE AS recorded_day, count(*) AS n_rows,
           avg(correct) AS accuracy, avg(-ln(greatest(probability[activity + 1], 1e-15))) AS log_loss,
           avg(list_sum([p * p FOR p IN probability]) - 2 * probability[activity + 1] + 1) AS brier
    FROM {{judged_log}}
    WHERE recorded_at IS NOT NULL AND activity < len(probability)
      AND len([p FOR p IN probability IF p BETWEEN 0 AND 1]) = len(probability)
    GROUP BY model_name, recorded_day
)
SELECT today.*, today.accuracy - yesterday.accuracy AS accuracy_change
FROM days AS today LEFT JOIN days AS yesterday
  ON yesterday.model_name = today.model_name AND yesterday.recorded_day = today.recorded_day - 1
