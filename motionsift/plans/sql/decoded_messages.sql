-- Every narrow message with its typed fields.
WITH texts AS (
    SELECT *, try(decode(payload)) AS body FROM accel_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS object FROM texts
), fields AS (
    SELECT message_id, entry.key, entry.type, entry.value ->> '$' AS text
    FROM objects, json_each(object) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY message_id, entry.key)
), typed AS (
    SELECT message_id,
           map(list(key), list(CASE WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                                    THEN try_cast(text AS DOUBLE) END)) AS numbers,
           max(try_cast(text AS INT)) FILTER (key = 'activity' AND type IN ('BIGINT', 'UBIGINT')) AS activity,
           max(CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN try(to_timestamp(try_cast(text AS BIGINT)))
                    WHEN regexp_full_match(text, '[0-9-]{10}[T ][0-9:.]+') THEN try_cast(text || 'Z' AS TIMESTAMPTZ)
                    WHEN regexp_matches(text, '^[0-9-]{10}[T ]') THEN try_cast(text AS TIMESTAMPTZ)
               END) FILTER (key = 'timestamp') AS tstamp
    FROM fields
    GROUP BY message_id
)
SELECT message_id, subject_id, arrived_at, payload, activity, tstamp, object IS NOT NULL AS is_object,
       [if(isfinite(x), x, NULL) FOR x IN [numbers['acceleration_x' || n] FOR n IN range(1, 13)]] AS features,
       list_count(features) = 12 AS scorable
FROM objects LEFT JOIN typed USING (message_id)
