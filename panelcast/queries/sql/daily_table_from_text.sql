SELECT * REPLACE (CASE WHEN rh >= 0 THEN rh END AS rh)
FROM {cast_measures}
