SELECT date_trunc('week', obs_date)::DATE AS week_start,
       count(*) FILTER (rh < 0.1) AS dry_rows,
       count(*) FILTER (rh >= 0.1) AS wet_rows,
       count(*) FILTER (rh IS NULL) AS missing_rows
FROM {keyed_observations}
GROUP BY week_start
