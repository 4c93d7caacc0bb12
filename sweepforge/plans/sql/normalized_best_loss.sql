-- Minimum validation loss min-max normalised within each problem.
WITH {{current_runs}}
SELECT run_id, problem_name, min_val_loss, norm_loss FROM n
