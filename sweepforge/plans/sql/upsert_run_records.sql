-- The results table after merging every daily batch: the winning record per run.
WITH {{current_runs}}
SELECT run_id, config_id, problem_name, architecture, optimizer, batch, learning_rate,
       epochs_ran, test_metric, finished_at
FROM cur
