-- Every complete twelve-sample window of the recordings.
SELECT recording_id, min(sample_no) AS first_sample, first(subject_id ORDER BY sample_no) AS subject_id,
       first(sampled_at ORDER BY sample_no) AS recorded_at, list(acc_x ORDER BY sample_no) AS features
FROM (SELECT DISTINCT * FROM sensor_samples WHERE isfinite(acc_x))
GROUP BY recording_id, sample_no::HUGEINT - (sample_no % 12 + 12) % 12
HAVING count(*) = 12
