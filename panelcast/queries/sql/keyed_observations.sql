-- The masked observations that have a station and a date.
SELECT * FROM {mask_negative} WHERE stn IS NOT NULL AND obs_date IS NOT NULL
