-- The history table after the whole log: winning row per run and epoch.
WITH {{winners}}
SELECT run_id, epoch, attempt, train_loss, val_loss, val_metric, logged_at FROM w
