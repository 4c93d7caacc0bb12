-- Convergence epoch of each run's current record.
WITH {{current_runs}}
SELECT run_id, convergence AS convergence_epoch FROM m
