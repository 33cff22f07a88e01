SELECT (rh >= 0.1)::DOUBLE AS label, count(*) AS n_rows FROM {forecast_table} GROUP BY label
