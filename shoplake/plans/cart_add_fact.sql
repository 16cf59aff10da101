-- Cart additions stated directly in SQL: inserts give their quantity, quantity increases the difference.
WITH firsts AS (
    SELECT min(msg_id) AS seq, value
    FROM db_change_msgs
    WHERE value IS NOT NULL
    GROUP BY value
),
objects AS (
    SELECT seq, value
    FROM firsts
    WHERE json_valid(value) AND starts_with(ltrim(value), '{')
),
changes AS (
    -- envelope A: row images, c/u/d/r, epoch milliseconds
    SELECT seq,
           CASE json_extract_string(value, '$.op') WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' END AS op,
           TRY_CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) AS ts_ms,
           json_extract(value, '$.after') AS new_row,
           json_extract(value, '$.before') AS old_row
    FROM objects
    WHERE json_extract_string(value, '$.op') IS NOT NULL
      AND json_extract_string(value, '$.source.db') = 'retail_oltp'
      AND json_extract_string(value, '$.source.table') = 'cart_info'
    UNION ALL
    -- envelope B: data and the changed columns' old values, epoch seconds
    SELECT seq,
           json_extract_string(value, '$.type') AS op,
           TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) * 1000 AS ts_ms,
           json_extract(value, '$.data') AS new_row,
           json_extract(value, '$.old') AS old_row
    FROM objects
    WHERE json_extract_string(value, '$.op') IS NULL
      AND json_extract_string(value, '$.database') = 'retail_oltp'
      AND json_extract_string(value, '$.table') = 'cart_info'
),
adds AS (
    SELECT seq, ts_ms, new_row,
           TRY_CAST(json_extract_string(new_row, '$.sku_num') AS INTEGER) AS new_num,
           TRY_CAST(json_extract_string(old_row, '$.sku_num') AS INTEGER) AS old_num,
           op,
           json_extract(old_row, '$.sku_num') IS NOT NULL AS had_old
    FROM changes
    WHERE ts_ms IS NOT NULL AND op IN ('insert', 'update')
)
SELECT seq,
       json_extract_string(new_row, '$.id') AS id,
       json_extract_string(new_row, '$.user_id') AS user_id,
       json_extract_string(new_row, '$.sku_id') AS sku_id,
       CASE WHEN op = 'insert' THEN new_num ELSE new_num - old_num END AS sku_num,
       make_timestamp(ts_ms * 1000) AS ts
FROM adds
WHERE (op = 'insert' AND new_num IS NOT NULL)
   OR (op = 'update' AND had_old AND new_num > old_num)
