WITH RECURSIVE model_input AS MATERIALIZED {assemble_features},
paths AS (
    SELECT model_id, tree_no, node_no, []::VARCHAR[] AS conditions FROM tree_nodes WHERE node_no = 0
    UNION ALL
    SELECT model_id, tree_no, CASE test WHEN '<=' THEN left_no ELSE right_no END,
           list_append(conditions, printf('%s %s %.1f', feature, test, threshold + 0))
    FROM paths
    JOIN tree_nodes USING (model_id, tree_no, node_no)
    JOIN {feature_names} USING (feature_no), (VALUES ('<='), ('>')) AS tests(test)
), reached AS (
    SELECT model_id, tree_no, node_no, count(*) AS reached_rows FROM {reached_leaves} GROUP BY ALL
)
SELECT model_id, tree_no, node_no,
       len(conditions)::INTEGER AS depth,
       coalesce(array_to_string(conditions, ' AND '), '') AS rule,
       (list_position(class_counts, list_max(class_counts)) - 1)::DOUBLE AS prediction,
       coalesce(reached_rows, 0) AS reached_rows
FROM paths
JOIN tree_nodes USING (model_id, tree_no, node_no)
JOIN tree_models USING (model_id)
LEFT JOIN reached USING (model_id, tree_no, node_no)
WHERE left_no < 0 AND kind IN ('tree', 'forest')
