SELECT nullif(COLUMNS(* EXCLUDE (line_id, file_name, line_text, received_at, f, is_data)), '')
       AS '\0'
FROM {split_lines}
WHERE is_data
