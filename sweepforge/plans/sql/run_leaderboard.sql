-- Three best current runs per problem by held-out metric.
WITH {{current_runs}},
t AS (
  SELECT c.*, lower(trim(e.task_type)) AS task
  FROM canon c JOIN experiment_configs e USING (config_id)
  WHERE lower(trim(e.task_type)) IN ('classification', 'regression')
    AND c.test_metric IS NOT NULL AND NOT isnan(c.test_metric)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY problem_name ORDER BY
           CASE WHEN task = 'classification' THEN -test_metric ELSE test_metric END, run_id) AS rank
  FROM t
)
SELECT problem_name, rank::INTEGER AS rank, run_id, optimizer, architecture, learning_rate, batch,
       test_metric
FROM r WHERE rank <= 3
