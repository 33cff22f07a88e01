SELECT * FROM {daily_table_from_text} WHERE stn IS NOT NULL AND obs_date IS NOT NULL
