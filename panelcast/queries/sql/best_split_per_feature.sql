WITH counts AS (
    SELECT feature, features[feature_no + 1] AS threshold,
           count(*) AS n, count(*) FILTER (rh >= 0.1) AS wet
    FROM {assemble_features}, {feature_names}
    GROUP BY ALL
), sides AS (
    SELECT feature, threshold,
           (sum(n) OVER up_to)::BIGINT AS left_rows,
           (sum(n) OVER whole)::BIGINT - left_rows AS right_rows,
           sum(wet) OVER whole / sum(n) OVER whole AS wet_share,
           sum(wet) OVER up_to / left_rows AS left_wet_share,
           (sum(wet) OVER whole - sum(wet) OVER up_to) / nullif(right_rows, 0) AS right_wet_share
    FROM counts
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY threshold)
), near_best AS (
    SELECT *,
           2 * wet_share * (1 - wet_share)
           - 2 * (left_rows * left_wet_share * (1 - left_wet_share)
                  + right_rows * right_wet_share * (1 - right_wet_share)) / (left_rows + right_rows)
           AS gain
    FROM sides
    WHERE left_rows >= 50 AND right_rows >= 50
    QUALIFY gain >= max(gain) OVER (PARTITION BY feature) - 1e-12
)
SELECT feature, threshold, gain, left_rows, right_rows, left_wet_share, right_wet_share
FROM {feature_names} LEFT JOIN near_best USING (feature)
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY threshold) = 1
