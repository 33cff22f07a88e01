WITH model_input AS MATERIALIZED {assemble_features},
margins AS (
    SELECT model_id, tree_no + 1 AS n_rounds, CASE WHEN rh >= cuts[1] THEN 1 ELSE -1 END AS y,
           sum(output) OVER (PARTITION BY model_id, obs_id ORDER BY tree_no) AS margin
    FROM {reached_leaves} JOIN model_input USING (obs_id)
    WHERE kind = 'boosted'
)
SELECT model_id, n_rounds,
       avg(ln(1 + exp(-2 * y * margin))) AS log_loss,
       avg(((margin > 0) = (y = 1))::INTEGER) AS accuracy,
       row_number() OVER (PARTITION BY model_id ORDER BY log_loss, n_rounds) = 1 AS is_best
FROM margins
GROUP BY model_id, n_rounds
