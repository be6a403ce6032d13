SELECT message_id, arrived_at,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN NOT is_object THEN 'malformed' ELSE 'bad_feature' END AS reason,
       if(is_object, list_position([x IS NULL FOR x IN features], true), NULL) AS first_bad_feature,
       coalesce(octet_length(payload), 0) AS payload_bytes
FROM {{decoded_messages}} WHERE NOT scorable
