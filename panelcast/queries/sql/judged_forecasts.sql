-- The logged forecasts that have both a label and a prediction.
SELECT * FROM forecast_log WHERE NOT isnan(label) AND NOT isnan(prediction)
