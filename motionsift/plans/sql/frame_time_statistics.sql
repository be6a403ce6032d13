WITH channels AS (
    SELECT *, sqrt(acc_x ^ 2 + acc_y ^ 2 + acc_z ^ 2) AS acc_mag,
           sqrt(gyro_x ^ 2 + gyro_y ^ 2 + gyro_z ^ 2) AS gyro_mag
    FROM {{frame_samples}}
), readings AS (
    SELECT *, abs(x - median(x) OVER frame) AS deviation, x * x / nullif(sum(x * x) OVER frame, 0) AS p
    FROM channels UNPIVOT (x FOR channel IN (acc_x, acc_y, acc_z, gyro_x, gyro_y, gyro_z, acc_mag, gyro_mag))
    WINDOW frame AS (PARTITION BY recording_id, first_sample, channel)
)
SELECT recording_id, first_sample, channel, avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value,
       stddev_samp(x) AS std, median(deviation) AS mad, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
       avg(x * x) AS energy, coalesce(sum(-p * ln(nullif(p, 0))), 0) AS entropy
FROM readings
GROUP BY ALL
