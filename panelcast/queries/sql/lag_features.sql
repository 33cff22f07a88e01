SELECT *,
       lag(COLUMNS(* EXCLUDE (obs_id, stn))) OVER (PARTITION BY stn ORDER BY obs_date, obs_id)
       AS 'lag_\0'
FROM {keyed_observations}
