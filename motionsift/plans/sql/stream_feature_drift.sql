WITH baseline AS (
    SELECT generate_subscripts(features, 1)::INT AS feature_no, unnest(features) AS value
    FROM {{narrow_readings}} WHERE scorable
), deciles AS (
    SELECT feature_no, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature_no, list(value ORDER BY value) AS sorted FROM baseline GROUP BY feature_no)
), live AS (
    SELECT timezone('UTC', arrived_at)::DATE AS arrival_day, generate_subscripts(features, 1)::INT AS feature_no,
           unnest(features) AS value
    FROM {{decoded_messages}} WHERE scorable
), counted AS (
    SELECT arrival_day, feature_no, count(*) AS n, histogram(len([e FOR e IN edges IF e < value])) AS counts
    FROM (FROM live UNION ALL BY NAME FROM baseline) JOIN deciles USING (feature_no)
    GROUP BY arrival_day, feature_no
), shares AS (
    SELECT *, [(coalesce(counts[bin], 0) + 0.5) / (n + 5) FOR bin IN range(10)] AS share FROM counted
)
SELECT p.arrival_day, feature_no, p.n AS n_messages,
       list_sum([(p.share[k] - q.share[k]) * ln(p.share[k] / q.share[k]) FOR k IN range(1, 11)]) AS psi
FROM shares AS p JOIN shares AS q USING (feature_no)
WHERE p.arrival_day IS NOT NULL AND q.arrival_day IS NULL
