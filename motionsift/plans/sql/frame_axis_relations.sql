WITH samples AS {{frame_samples}},
sensors AS (
    SELECT recording_id, first_sample, 'acc' AS sensor, acc_x AS x, acc_y AS y, acc_z AS z FROM samples
    UNION ALL
    SELECT recording_id, first_sample, 'gyro', gyro_x, gyro_y, gyro_z FROM samples
), frames AS (
    SELECT recording_id, first_sample, sensor, avg(abs(x) + abs(y) + abs(z)) AS magnitude_area,
           if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS corr_xy,
           if(min(x) < max(x) AND min(z) < max(z), corr(x, z), NULL) AS corr_xz,
           if(min(y) < max(y) AND min(z) < max(z), corr(y, z), NULL) AS corr_yz,
           [avg(x), avg(y), avg(z)] AS mean, sqrt(avg(x) ^ 2 + avg(y) ^ 2 + avg(z) ^ 2) AS size
    FROM sensors GROUP BY ALL
)
SELECT * EXCLUDE (mean, size),
       if(size >= 1e-9, acos(mean[1] / size), NULL) AS angle_x,
       if(size >= 1e-9, acos(mean[2] / size), NULL) AS angle_y,
       if(size >= 1e-9, acos(mean[3] / size), NULL) AS angle_z
FROM frames
