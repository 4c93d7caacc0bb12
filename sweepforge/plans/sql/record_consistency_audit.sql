-- Each current record checked against the training rules.
WITH {{current_runs}}
SELECT run_id,
  coalesce(train_loss_history IS NOT NULL AND val_loss_history IS NOT NULL
           AND val_metric_history IS NOT NULL AND len(train_loss_history) = epochs_ran
           AND len(val_loss_history) = epochs_ran AND len(val_metric_history) = epochs_ran,
           false) AS lengths_ok,
  coalesce(stopped_early = (epochs_ran < epochs), false) AS stop_flag_ok,
  coalesce(best_epoch >= 1 AND best_epoch <= epochs_ran
           AND best_epoch <= len(val_loss_history)
           AND val_loss_history[best_epoch] IS NOT NULL
           AND best_val_loss = val_loss_history[best_epoch], false) AS best_ok,
  coalesce(early_stopping IS NOT NULL
           AND epochs_ran + epochs + min_epochs_before_early_stop + patience IS NOT NULL
           AND (NOT early_stopping
                OR epochs_ran >= least(epochs, min_epochs_before_early_stop + patience)),
           false) AS earliest_stop_ok
FROM cur
