WITH scored AS (
    SELECT * FROM {judged_forecasts} WHERE split_name = 'test' AND stn IS NOT NULL
), sized AS (
    SELECT model_name, stn, (label = prediction)::INTEGER AS hit,
           count(*) OVER (PARTITION BY model_name, stn, label) AS n,
           count(*) OVER (PARTITION BY model_name, stn, prediction) AS m
    FROM scored
)
SELECT model_name, stn,
       count(*) AS n_rows,
       avg(hit * 2 * n / (n + m)) AS f1,
       avg(hit) AS accuracy,
       avg(hit * n / m) AS weighted_precision,
       avg(hit) AS weighted_recall,
       row_number() OVER (PARTITION BY model_name ORDER BY sum(hit) / count(*), stn) AS rank
FROM sized
GROUP BY model_name, stn
