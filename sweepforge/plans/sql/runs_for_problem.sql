-- Current runs of the classification problem.
WITH {{current_runs}}
SELECT run_id, problem_name, architecture, optimizer, learning_rate, batch, test_metric
FROM canon WHERE problem_name = 'classification'
