WITH per_tree AS (
    SELECT model_id, feature_no,
           sum(gain * n_rows)
           / nullif(sum(sum(gain * n_rows)) OVER (PARTITION BY model_id, tree_no), 0) AS score
    FROM tree_nodes
    WHERE left_no >= 0
    GROUP BY model_id, tree_no, feature_no
), per_model AS (
    SELECT model_id, feature,
           coalesce(sum(score) / nullif(sum(sum(score)) OVER (PARTITION BY model_id), 0), 0)
           AS importance
    FROM (SELECT * FROM tree_models, {feature_names})
    LEFT JOIN per_tree USING (model_id, feature_no)
    GROUP BY model_id, feature
)
SELECT *,
       (row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature))::INTEGER
       AS rank
FROM per_model
