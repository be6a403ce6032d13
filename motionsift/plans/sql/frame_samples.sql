-- The samples of every complete frame.
SELECT * REPLACE (try_cast(first_sample AS BIGINT) AS first_sample) FROM (
    SELECT *, unnest([0, -64]) + sample_no::HUGEINT - (sample_no & 63) AS first_sample
    FROM (SELECT DISTINCT * EXCLUDE (subject_id, sampled_at) FROM sensor_samples)
    WHERE isfinite(COLUMNS('^(acc|gyro)_'))
)
QUALIFY count(*) OVER (PARTITION BY recording_id, first_sample) = 128
