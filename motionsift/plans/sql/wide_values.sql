-- One row for each feature of each wide row.
SELECT * EXCLUDE (features), generate_subscripts(features, 1)::INT AS field_no, unnest(features) AS value
FROM {{wide_readings}}
