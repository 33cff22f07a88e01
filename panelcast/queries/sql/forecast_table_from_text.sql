WITH lagged AS (
    SELECT *, lag(COLUMNS(* EXCLUDE (stn))) OVER series AS 'lag_\0'
    FROM {daily_table_from_text}
    WHERE stn IS NOT NULL AND obs_date IS NOT NULL
    WINDOW series AS (
        PARTITION BY stn
        ORDER BY obs_date, ddvec NULLS FIRST, fhvec NULLS FIRST, fg NULLS FIRST, tg NULLS FIRST,
                 sq NULLS FIRST, sp NULLS FIRST, q NULLS FIRST, pg NULLS FIRST, ng NULLS FIRST,
                 ug NULLS FIRST, ev24 NULLS FIRST, rh NULLS FIRST
    )
)
SELECT obs_date, stn, lag_obs_date, lag_ddvec, lag_fhvec, lag_fg, lag_tg, lag_sq, lag_sp, lag_q,
       lag_pg, lag_ng, lag_ug, lag_ev24, lag_rh, rh
FROM lagged
WHERE COLUMNS(*) IS NOT NULL
