SELECT * EXCLUDE (obs_date, stn, lag_obs_date, rh) FROM {forecast_table}
