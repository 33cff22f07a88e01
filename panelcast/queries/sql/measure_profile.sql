WITH readings AS (
    SELECT year(obs_date)::INTEGER AS obs_year, measure, nullif(reading, 'NaN'::DOUBLE) AS value
    FROM daily_obs
    UNPIVOT INCLUDE NULLS (
        reading FOR measure IN (ddvec, fhvec, fg, tg, sq, sp, q, pg, ng, ug, ev24, rh)
    )
    WHERE obs_date IS NOT NULL
)
SELECT obs_year, measure,
       count(*) AS n_rows,
       count(*) FILTER (value IS NULL) AS n_missing,
       count(*) FILTER (value < 0) AS n_negative,
       count(*) FILTER (value = 0) AS n_zero,
       min(value) AS min_value,
       max(value) AS max_value,
       avg(value) AS mean_value
FROM readings
GROUP BY obs_year, measure
