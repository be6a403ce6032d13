SELECT source_table, field_no, field_name, count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (NOT isfinite(value)) AS n_not_finite, count(finite) AS n_finite, min(finite) AS min_value,
       max(finite) AS max_value, avg(finite) AS mean_value, stddev_samp(finite) AS std
FROM (SELECT *, if(isfinite(value), value, NULL) AS finite FROM {{wide_values}}) JOIN wide_fields USING (field_no)
GROUP BY ALL
