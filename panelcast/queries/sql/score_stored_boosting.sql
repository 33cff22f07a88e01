SELECT model_id, obs_id, label, margin, probability[2] AS probability, prediction
FROM {scored_forecast_table}
WHERE kind = 'boosted'
