WITH scored AS (
    SELECT model_id, year(obs_date)::INTEGER AS obs_year, label, prediction
    FROM {scored_forecast_table} JOIN daily_obs USING (obs_id)
), sized AS (
    SELECT model_id, obs_year, (label = prediction)::INTEGER AS hit,
           count(*) OVER (PARTITION BY model_id, obs_year, label) AS n,
           count(*) OVER (PARTITION BY model_id, obs_year, prediction) AS m
    FROM scored
)
SELECT model_id, obs_year,
       count(*) AS n_rows,
       avg(hit * 2 * n / (n + m)) AS f1,
       avg(hit) AS accuracy,
       avg(hit * n / m) AS weighted_precision,
       avg(hit) AS weighted_recall
FROM sized
GROUP BY model_id, obs_year
