WITH flagged AS (
    SELECT stn, obs_date, obs_id,
           stn IS NULL OR obs_date IS NULL AS no_key,
           rh < 0 AS negative,
           list_bool_or([
               value IS NULL OR isnan(value)
               FOR value IN [ddvec, fhvec, fg, tg, sq, sp, q, pg, ng, ug, ev24, rh]
           ]) AS missing
    FROM daily_obs
), outcomes AS (
    SELECT stn,
           CASE WHEN no_key THEN 'no_key'
                WHEN row_number() OVER series = 1 THEN 'first_row'
                WHEN negative THEN 'negative_rh'
                WHEN missing THEN 'missing_measure'
                WHEN lag(negative) OVER series THEN 'previous_negative_rh'
                WHEN lag(missing) OVER series THEN 'previous_missing_measure'
                ELSE 'kept' END AS outcome
    FROM flagged
    WINDOW series AS (PARTITION BY no_key, stn ORDER BY obs_date, obs_id)
)
SELECT stn, outcome, count(*) AS n_rows FROM outcomes GROUP BY stn, outcome
