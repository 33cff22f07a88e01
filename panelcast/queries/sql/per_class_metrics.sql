SELECT model_name, split_name, class_no,
       count(*) FILTER (label = class_no) AS true_rows,
       count(*) FILTER (prediction = class_no) AS predicted_rows,
       count(*) FILTER (label = prediction) AS correct_rows,
       correct_rows / greatest(predicted_rows, 1) AS class_precision,
       correct_rows / greatest(true_rows, 1) AS class_recall,
       2 * correct_rows / (true_rows + predicted_rows) AS class_f1
FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class_no FROM {judged_forecasts})
GROUP BY model_name, split_name, class_no
