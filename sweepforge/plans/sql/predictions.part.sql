p AS (
  SELECT DISTINCT ON (run_id, sample_id) * FROM predictions WHERE y_true IS NOT NULL
),
rt AS (
  SELECT DISTINCT r.run_id, lower(trim(e.task_type)) AS task
  FROM run_records r JOIN experiment_configs e USING (config_id)
  WHERE lower(trim(e.task_type)) IN ('classification', 'regression')
),
q AS (
  SELECT p.*, CASE WHEN y_pred IS NULL OR isnan(y_pred) THEN y_pred
                   ELSE least(greatest(y_pred, 1e-12), 1 - 1e-12) END AS qp,
         CASE WHEN NOT isnan(y_pred) AND y_pred >= 0.5 THEN 1.0 ELSE 0.0 END AS cls
  FROM p
)
