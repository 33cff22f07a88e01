-- The leaf that each row of `model_input` (obs_id, features) reaches in every stored tree.
WITH RECURSIVE walk AS (
    SELECT obs_id, model_id, tree_no, node_no FROM model_input, tree_nodes WHERE node_no = 0
    UNION ALL
    SELECT obs_id, model_id, tree_no,
           CASE WHEN features[feature_no + 1] <= threshold THEN left_no ELSE right_no END
    FROM walk
    JOIN tree_nodes USING (model_id, tree_no, node_no)
    JOIN model_input USING (obs_id)
    WHERE left_no >= 0
)
SELECT obs_id, model_id, kind, cuts, tree_no, node_no, class_counts,
       tree_weights[tree_no + 1] * leaf_value AS output
FROM walk
JOIN tree_nodes USING (model_id, tree_no, node_no)
JOIN tree_models USING (model_id)
WHERE left_no < 0
