WITH scored AS (
    UNPIVOT (
        SELECT (rh >= 0.1)::INTEGER AS label,
               (avg(label) OVER () > 0.5)::INTEGER AS majority,
               (lag_rh >= 0.1)::INTEGER AS persistence,
               (avg(label) OVER (PARTITION BY stn, month(obs_date)) > 0.5)::INTEGER AS climate
        FROM {forecast_table}
    ) ON majority, persistence, climate INTO NAME baseline VALUE prediction
), sized AS (
    SELECT baseline, (label = prediction)::INTEGER AS hit,
           count(*) OVER (PARTITION BY baseline, label) AS n,
           count(*) OVER (PARTITION BY baseline, prediction) AS m
    FROM scored
)
SELECT baseline,
       count(*) AS n_rows,
       avg(hit * 2 * n / (n + m)) AS f1,
       avg(hit) AS accuracy,
       avg(hit * n / m) AS weighted_precision,
       avg(hit) AS weighted_recall
FROM sized
GROUP BY baseline
