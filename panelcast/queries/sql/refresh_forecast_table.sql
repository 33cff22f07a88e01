WITH first_load AS (
    SELECT * FROM daily_obs WHERE received_at < TIMESTAMP '2024-01-01 00:00:00'
), before AS (
    WITH daily_obs AS (SELECT * FROM first_load) SELECT * FROM {forecast_table}
), after AS (
    SELECT * FROM {forecast_table}
)
SELECT obs_id,
       CASE WHEN obs_id IN (SELECT obs_id FROM before) THEN 'update' ELSE 'insert' END
       AS change_type,
       * EXCLUDE (obs_id)
FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
UNION ALL
SELECT obs_id, 'delete', * EXCLUDE (obs_id) FROM before ANTI JOIN after USING (obs_id)
