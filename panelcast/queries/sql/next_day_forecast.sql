WITH latest AS (
    SELECT * FROM {keyed_observations}
    QUALIFY row_number() OVER (PARTITION BY stn ORDER BY obs_date DESC, obs_id DESC) = 1
), model_input AS MATERIALIZED (
    SELECT obs_id, [ddvec, fhvec, fg, tg, sq, sp, q, pg, ng, ug, ev24, rh] AS features
    FROM latest
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT model_id, stn, obs_id, obs_date + 1 AS forecast_date, prediction,
       probability[prediction::INTEGER + 1] AS confidence
FROM (SELECT * FROM latest, tree_models)
LEFT JOIN {model_verdicts} USING (model_id, obs_id)
