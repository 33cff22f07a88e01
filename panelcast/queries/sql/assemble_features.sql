SELECT obs_id,
       [lag_ddvec, lag_fhvec, lag_fg, lag_tg, lag_sq, lag_sp, lag_q, lag_pg, lag_ng, lag_ug,
        lag_ev24, lag_rh] AS features,
       rh
FROM {forecast_table}
