-- NaN is found with isnan, since Parquet statistics let DuckDB fold a comparison with it to false.
SELECT obs_id, stn, obs_date,
       CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (obs_id, stn, obs_date, rh, received_at)))
            THEN COLUMNS(* EXCLUDE (obs_id, stn, obs_date, rh, received_at)) END AS '\0',
       CASE WHEN rh >= 0 AND NOT isnan(rh) THEN rh END AS rh
FROM daily_obs
