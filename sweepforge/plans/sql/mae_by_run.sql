-- Mean absolute error of stored predictions per run and split.
WITH {{predictions}}
SELECT run_id, split, count(*) AS rows, avg(abs(y_true - y_pred)) AS mae
FROM p GROUP BY run_id, split
