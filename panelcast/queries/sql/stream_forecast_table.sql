-- Whatever the batches, the stream ends with the table of a full build.
SELECT * FROM {forecast_table}
