WITH model_input AS MATERIALIZED (
    SELECT obs_id, stn, obs_date,
           [ddvec, fhvec, fg, tg, sq, sp, q, pg, ng, ug, ev24, rh] AS features
    FROM {keyed_observations}
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT model_id, obs_id, stn, obs_date + 1 AS forecast_date, prediction,
       probability[prediction::INTEGER + 1] AS confidence
FROM {model_verdicts}
JOIN model_input USING (obs_id)
