-- Task loss and metric of stored predictions per run and split.
WITH {{predictions}}
SELECT q.run_id, q.split, rt.task, count(*) AS rows,
       avg(CASE WHEN rt.task = 'classification'
                THEN -(y_true * ln(qp) + (1 - y_true) * ln(1 - qp))
                ELSE (y_true - y_pred) * (y_true - y_pred) END) AS loss,
       avg(CASE WHEN rt.task = 'classification'
                THEN CASE WHEN cls = y_true THEN 1.0 ELSE 0.0 END
                ELSE abs(y_true - y_pred) END) AS metric
FROM q JOIN rt USING (run_id)
GROUP BY q.run_id, q.split, rt.task
