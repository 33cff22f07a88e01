-- Every stored model's margin, class probabilities and class for each row of `model_input`.
WITH leaves AS MATERIALIZED {reached_leaves},
shares AS (
    SELECT model_id, obs_id, class_no, avg(share) AS share
    FROM (
        SELECT model_id, obs_id, generate_subscripts(class_counts, 1) AS class_no,
               unnest(class_counts) / list_sum(class_counts) AS share
        FROM leaves
    )
    GROUP BY ALL
), votes AS (
    SELECT model_id, obs_id, list(share ORDER BY class_no) AS probability, max(share) AS top
    FROM shares
    GROUP BY ALL
), margins AS (
    SELECT model_id, obs_id, sum(output) AS margin FROM leaves WHERE kind = 'boosted' GROUP BY ALL
)
SELECT model_id, obs_id, NULL::DOUBLE AS margin, probability,
       (list_position([share >= top - 1e-12 FOR share IN probability], true) - 1)::DOUBLE
       AS prediction
FROM votes
UNION ALL
SELECT model_id, obs_id, margin, [1 / (1 + exp(2 * margin)), 1 / (1 + exp(-2 * margin))],
       (margin > 0)::DOUBLE
FROM margins
