SELECT stn, obs_date, ddvec, fhvec, fg, tg, sq, sp, q, pg, ng, ug, ev24, rh
FROM {typed_lines}
