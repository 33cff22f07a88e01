WITH model_input AS MATERIALIZED {assemble_features},
shares AS (
    SELECT model_id, obs_id, tree_no, len([cut FOR cut IN cuts IF cut <= rh]) AS label,
           generate_subscripts(class_counts, 1) - 1 AS class_no,
           unnest(class_counts) / list_sum(class_counts) AS share
    FROM {reached_leaves} JOIN model_input USING (obs_id)
    WHERE kind = 'forest'
), means AS (
    SELECT *, avg(share) OVER (PARTITION BY model_id, obs_id, class_no ORDER BY tree_no) AS mean
    FROM shares
), near_best AS (
    SELECT * FROM means
    QUALIFY mean >= max(mean) OVER (PARTITION BY model_id, obs_id, tree_no) - 1e-12
), predictions AS (
    SELECT model_id, tree_no, label, min(class_no) AS prediction,
           arg_max(prediction, tree_no) OVER (PARTITION BY model_id, obs_id) AS whole_forest
    FROM near_best
    GROUP BY model_id, obs_id, tree_no, label
)
SELECT model_id, tree_no + 1 AS n_trees,
       avg((prediction = label)::INTEGER) AS accuracy,
       avg((prediction = whole_forest)::INTEGER) AS agreement
FROM predictions
GROUP BY model_id, tree_no
