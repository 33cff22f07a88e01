-- The data lines with all 41 fields typed; nothing is masked.
WITH trimmed AS (
    SELECT line_id, file_name, received_at,
           trim(COLUMNS(* EXCLUDE (line_id, file_name, line_text, received_at, f, is_data)), ' ')
           AS '\0'
    FROM {split_lines}
    WHERE is_data
)
SELECT line_id, file_name, received_at,
       try_cast(regexp_extract(stn, '^[+-]?[0-9]+$') AS BIGINT) AS stn,
       CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date >= '0001'
            THEN try_strptime(obs_date, '%Y%m%d')::DATE END AS obs_date,
       try_cast(regexp_extract(
           COLUMNS(* EXCLUDE (line_id, file_name, received_at, stn, obs_date)),
           '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'
       ) AS DOUBLE) AS '\0'
FROM trimmed
