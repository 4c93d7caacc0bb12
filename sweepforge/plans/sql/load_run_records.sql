-- Current canonical runs with their task and a history consistency flag.
WITH {{current_runs}}
SELECT c.run_id, c.problem_name, lower(trim(e.task_type)) AS task, c.architecture, c.optimizer,
       c.batch, c.learning_rate, c.epochs_ran, c.test_loss, c.test_metric,
       coalesce(c.train_loss_history IS NOT NULL AND c.val_loss_history IS NOT NULL
                AND c.val_metric_history IS NOT NULL
                AND len(c.train_loss_history) = c.epochs_ran
                AND len(c.val_loss_history) = c.epochs_ran
                AND len(c.val_metric_history) = c.epochs_ran, false) AS history_ok
FROM canon c JOIN experiment_configs e USING (config_id)
WHERE lower(trim(e.task_type)) IN ('classification', 'regression')
