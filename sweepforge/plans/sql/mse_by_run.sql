-- Mean squared error of stored predictions per run and split.
WITH {{predictions}}
SELECT run_id, split, count(*) AS rows, avg((y_true - y_pred) * (y_true - y_pred)) AS mse
FROM p GROUP BY run_id, split
