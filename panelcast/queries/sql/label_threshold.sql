SELECT obs_id, stn, obs_date, rh, (rh >= 0.1)::DOUBLE AS label FROM {mask_negative}
