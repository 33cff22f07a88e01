-- Every stored model's verdict and label for each row of the forecast table.
WITH model_input AS MATERIALIZED {assemble_features}
SELECT model_id, kind, obs_id, len([cut FOR cut IN cuts IF cut <= rh])::DOUBLE AS label,
       margin, probability, prediction
FROM {model_verdicts}
JOIN model_input USING (obs_id)
JOIN tree_models USING (model_id)
