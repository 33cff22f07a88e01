SELECT model_id, obs_id, label, probability, prediction
FROM {scored_forecast_table}
WHERE kind IN ('tree', 'forest')
