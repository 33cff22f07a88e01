SELECT model_name, split_name, label, prediction, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, split_name, label) AS label_share
FROM {judged_forecasts}
GROUP BY model_name, split_name, label, prediction
