WITH scored AS (
    SELECT * FROM {judged_forecasts}
), sized AS (
    SELECT model_name, split_name, (label = prediction)::INTEGER AS hit,
           count(*) OVER (PARTITION BY model_name, split_name, label) AS n,
           count(*) OVER (PARTITION BY model_name, split_name, prediction) AS m
    FROM scored
)
SELECT model_name, split_name,
       count(*) AS n_rows,
       avg(hit * 2 * n / (n + m)) AS f1,
       avg(hit) AS accuracy,
       avg(hit * n / m) AS weighted_precision,
       avg(hit) AS weighted_recall
FROM sized
GROUP BY model_name, split_name
