SELECT * FROM {forecast_table} ORDER BY stn, obs_date, obs_id LIMIT 10
