SELECT stn, obs_date, ddvec, fhvec, fg, tg, sq, sp, q, pg, ng, ug, ev24,
       CASE WHEN rh >= 0 THEN rh END AS rh, file_name, line_id
FROM {typed_lines}
WHERE stn IS NOT NULL AND obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stn, obs_date ORDER BY received_at DESC, line_id DESC) = 1
