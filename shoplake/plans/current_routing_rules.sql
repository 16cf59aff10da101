-- Routing rules in force at the end of the configuration feed, stated directly in SQL.
WITH firsts AS (
    SELECT min(msg_id) AS seq, value
    FROM config_change_msgs
    WHERE value IS NOT NULL
    GROUP BY value
),
decoded AS (
    SELECT seq,
           json_extract_string(value, '$.source.table') AS tbl,
           json_extract_string(value, '$.op') AS op,
           TRY_CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) AS ts_ms,
           CASE WHEN json_extract_string(value, '$.op') = 'd' THEN json_extract(value, '$.before')
                ELSE json_extract(value, '$.after') END AS img
    FROM firsts
    WHERE json_valid(value) AND starts_with(ltrim(value), '{')
),
rules AS (
    SELECT seq, ts_ms, op,
           CASE WHEN tbl = 'table_process_dim' THEN 'dim' ELSE 'dwd' END AS kind,
           json_extract_string(img, '$.source_table') AS source_table,
           CASE WHEN tbl = 'table_process_dwd' THEN json_extract_string(img, '$.source_type') END AS source_type,
           json_extract_string(img, '$.sink_table') AS sink_table,
           json_extract_string(img, '$.sink_columns') AS sink_columns,
           CASE WHEN tbl = 'table_process_dim' THEN json_extract_string(img, '$.sink_family') END AS sink_family,
           CASE WHEN tbl = 'table_process_dim' THEN json_extract_string(img, '$.sink_row_key') END AS sink_row_key
    FROM decoded
    WHERE tbl IN ('table_process_dim', 'table_process_dwd') AND op IS NOT NULL AND ts_ms IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY kind, source_table, source_type ORDER BY ts_ms DESC, seq DESC) AS rn
    FROM rules
    WHERE source_table IS NOT NULL
)
SELECT kind, source_table, source_type, sink_table, sink_columns, sink_family, sink_row_key,
       make_timestamp(ts_ms * 1000) AS valid_from
FROM ranked
WHERE rn = 1 AND op <> 'd'
