-- Binary cross-entropy of stored probabilities per classification run and split.
WITH {{predictions}}
SELECT run_id, split, count(*) AS rows,
       avg(-(y_true * ln(qp) + (1 - y_true) * ln(1 - qp))) AS bce
FROM q WHERE run_id IN (SELECT run_id FROM rt WHERE task = 'classification')
GROUP BY run_id, split
