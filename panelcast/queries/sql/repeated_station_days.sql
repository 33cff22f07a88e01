SELECT stn, obs_date,
       count(*) AS n_rows,
       count(DISTINCT [ddvec, fhvec, fg, tg, sq, sp, q, pg, ng, ug, ev24, rh]) AS n_versions,
       min(rh) AS min_rh,
       max(rh) AS max_rh
FROM {keyed_observations}
GROUP BY stn, obs_date
HAVING count(*) > 1
