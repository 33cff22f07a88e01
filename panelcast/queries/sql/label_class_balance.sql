WITH sorted AS (
    SELECT rh, row_number() OVER (ORDER BY rh) AS position, count(*) OVER () AS n
    FROM {forecast_table}
), cuts AS (
    SELECT k, list_sort(list_distinct(list(rh))) AS cuts
    FROM sorted, range(2, 6) AS counts(k), range(1, 5) AS steps(i)
    WHERE i < k AND position = (i * n + k - 1) // k
    GROUP BY k
), classes AS (
    SELECT k, label, cuts[label] AS low_cut, cuts[label + 1] AS high_cut
    FROM cuts, unnest(range(len(cuts) + 1)) AS labels(label)
)
SELECT k::INTEGER AS num_classes, label::DOUBLE AS label, low_cut, high_cut,
       count(*) FILTER (coalesce(rh >= low_cut, true) AND coalesce(rh < high_cut, true)) AS n_rows
FROM classes, sorted
GROUP BY ALL
