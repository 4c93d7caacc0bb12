-- Derived curve metrics of each run's current record.
WITH {{current_runs}}
SELECT run_id, min_val_loss, best_val_loss, final_train_loss, final_val_loss,
       len(train_loss_history)::INTEGER AS epochs_ran, tolerance, convergence
FROM m
