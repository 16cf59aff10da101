-- Change messages that cannot be decoded, stated directly in SQL: not one JSON object,
-- neither envelope, or no readable event time. Every copy is listed.
WITH parsed AS (
    SELECT msg_id, arrival_ts, value,
           json_valid(value) AND starts_with(ltrim(value), '{') AS is_object,
           CASE WHEN json_valid(value) THEN value END AS doc
    FROM db_change_msgs
    WHERE value IS NOT NULL
),
classified AS (
    SELECT msg_id, arrival_ts, value, is_object, doc,
           json_extract_string(doc, '$.op') IS NOT NULL
               AND json_extract_string(doc, '$.source.table') IS NOT NULL AS is_a,
           json_extract_string(doc, '$.type') IS NOT NULL
               AND json_extract_string(doc, '$.table') IS NOT NULL AS is_b
    FROM parsed
)
SELECT msg_id, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, value,
       CASE WHEN NOT is_object THEN 'not a JSON object'
            WHEN NOT (is_a OR is_b) THEN 'neither change envelope'
            ELSE 'unreadable event time' END AS reason
FROM classified
WHERE NOT is_object
   OR NOT (is_a OR is_b)
   OR (is_a AND NOT regexp_full_match(coalesce(json_extract_string(doc, '$.ts_ms'), ''), '-?[0-9]+'))
   OR (NOT is_a AND NOT regexp_full_match(coalesce(json_extract_string(doc, '$.ts'), ''), '-?[0-9]+'))
