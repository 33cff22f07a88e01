WITH judged AS (
    SELECT model_id, issued.obs_id, issued.stn, forecast_date, prediction,
           truth.obs_id AS truth_obs_id,
           CASE WHEN rh IS NOT NULL THEN len([cut FOR cut IN cuts IF cut <= rh])::DOUBLE END
           AS label
    FROM {stream_score_observations} AS issued
    JOIN tree_models USING (model_id)
    LEFT JOIN {stream_latest_station_days} AS truth
           ON truth.stn = issued.stn AND truth.obs_date = forecast_date
)
SELECT *,
       CASE WHEN truth_obs_id IS NULL THEN 'unobserved'
            WHEN label IS NULL THEN 'missing_rh'
            WHEN label = prediction THEN 'right'
            ELSE 'wrong' END AS outcome
FROM judged
