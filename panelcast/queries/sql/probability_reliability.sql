WITH entries AS (
    SELECT model_name, label, (generate_subscripts(probability, 1) - 1)::INTEGER AS class_no,
           unnest(probability) AS p
    FROM forecast_log
    WHERE split_name = 'test' AND NOT isnan(label)
)
SELECT model_name, class_no, least(floor(10 * p), 9)::INTEGER AS bin_no,
       count(*) AS n_rows,
       avg(p) AS mean_probability,
       avg((label = class_no)::INTEGER) AS observed_share
FROM entries
WHERE p BETWEEN 0 AND 1 AND NOT isnan(p)
GROUP BY ALL
