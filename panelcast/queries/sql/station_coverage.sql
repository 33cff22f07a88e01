WITH steps AS (
    SELECT stn, obs_date, obs_date - lag(obs_date) OVER (PARTITION BY stn ORDER BY obs_date) AS step
    FROM {keyed_observations}
)
SELECT stn,
       count(*) AS n_rows,
       count(DISTINCT obs_date) AS n_days,
       min(obs_date) AS first_date,
       max(obs_date) AS last_date,
       count(*) FILTER (step > 1) AS n_gaps,
       max(obs_date) - min(obs_date) + 1 - count(DISTINCT obs_date) AS missing_days,
       coalesce(max(step - 1) FILTER (step > 1), 0) AS longest_gap
FROM steps
GROUP BY stn
