-- Thresholded accuracy of stored probabilities per classification run and split.
WITH {{predictions}}
SELECT run_id, split, count(*) AS rows, avg(CASE WHEN cls = y_true THEN 1.0 ELSE 0.0 END) AS accuracy
FROM q WHERE run_id IN (SELECT run_id FROM rt WHERE task = 'classification')
GROUP BY run_id, split
