SELECT stn, obs_date, obs_id, ddvec, fhvec, fg, tg, sq, sp, q, pg, ng, ug, ev24, rh,
       count(*) OVER (PARTITION BY stn, obs_date) AS n_reports
FROM {keyed_observations} JOIN (SELECT obs_id, received_at FROM daily_obs) USING (obs_id)
QUALIFY row_number() OVER (PARTITION BY stn, obs_date ORDER BY received_at DESC, obs_id DESC) = 1
