WITH samples AS (
    SELECT recording_id, sample_no::HUGEINT AS sample_no, count(*) AS n_rows,
           [x FOR x IN [acc_x, acc_y, acc_z] IF isfinite(x)] AS acc,
           [x FOR x IN [gyro_x, gyro_y, gyro_z] IF isfinite(x)] AS gyro
    FROM sensor_samples GROUP BY ALL
)
SELECT s.recording_id, count(*) AS n_samples, sum(s.n_rows - 1)::BIGINT AS n_copies,
       try_cast(max(s.sample_no) - min(s.sample_no) AS BIGINT) - (count(*) - 1) AS n_missing,
       count(*) FILTER (previous.sample_no IS NULL) - 1 AS n_gaps,
       count(*) FILTER (len(s.acc) + len(s.gyro) < 6) AS n_unreadable,
       count(*) FILTER (list_max([abs(x) FOR x IN s.acc]) >= 8) AS n_spikes,
       count(*) FILTER (len(s.acc) = 3 AND s.acc = previous.acc OR len(s.gyro) = 3 AND s.gyro = previous.gyro) AS n_stuck
FROM samples AS s
LEFT JOIN samples AS previous ON previous.recording_id = s.recording_id AND previous.sample_no = s.sample_no - 1
GROUP BY s.recording_id
