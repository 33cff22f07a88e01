WITH keys AS (
    SELECT line_id, stn IS NULL OR obs_date IS NULL AS bad_key FROM {typed_lines}
), kinds AS (
    SELECT file_name, line_id, is_data, len(f) AS width,
           CASE WHEN starts_with(line_text, '#') THEN 'comment'
                WHEN NOT is_data THEN 'blank'
                WHEN len(f) <> 41 THEN 'wrong_width'
                WHEN bad_key THEN 'bad_key'
                WHEN NOT list_bool_and([
                    regexp_full_match(
                        text, ' *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)? *'
                    )
                    FOR text IN [ddvec, fhvec, fg, tg, sq, sp, q, pg, ng, ug, ev24, rh]
                ]) THEN 'bad_measure'
                ELSE 'good' END AS kind
    FROM {split_lines} LEFT JOIN keys USING (line_id)
)
SELECT file_name,
       count(*) AS n_lines,
       count(*) FILTER (kind = 'comment') AS comment_lines,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'wrong_width') AS wrong_width_lines,
       count(*) FILTER (kind = 'bad_key') AS bad_key_lines,
       count(*) FILTER (kind = 'bad_measure') AS bad_measure_lines,
       count(*) FILTER (kind = 'good') AS good_lines,
       (arg_min(width, line_id) FILTER (is_data))::INTEGER AS first_width
FROM kinds
GROUP BY file_name
