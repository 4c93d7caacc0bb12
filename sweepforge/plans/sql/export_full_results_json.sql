-- Every stored record, repeats included.
SELECT run_id, optimizer, epochs_ran, test_metric, train_loss_history, val_loss_history,
       val_metric_history, finished_at
FROM run_records
