WITH scored AS (
    SELECT DISTINCT forecast_id, model_name, date_trunc('month', obs_date)::DATE AS month_start,
           label, prediction
    FROM {judged_forecasts}
    WHERE obs_date IS NOT NULL
), sized AS (
    SELECT model_name, month_start, (label = prediction)::INTEGER AS hit,
           count(*) OVER (PARTITION BY model_name, month_start, label) AS n,
           count(*) OVER (PARTITION BY model_name, month_start, prediction) AS m
    FROM scored
)
SELECT model_name, month_start,
       count(*) AS n_rows,
       avg(hit * 2 * n / (n + m)) AS f1,
       avg(hit) AS accuracy,
       avg(hit * n / m) AS weighted_precision,
       avg(hit) AS weighted_recall
FROM sized
GROUP BY model_name, month_start
