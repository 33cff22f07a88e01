SELECT * EXCLUDE (line_id, file_name, received_at), year(obs_date)::INTEGER AS obs_year
FROM {typed_lines}
WHERE stn IS NOT NULL AND obs_date IS NOT NULL
