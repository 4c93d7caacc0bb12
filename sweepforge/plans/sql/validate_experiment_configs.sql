-- Validity, first broken rule and grid size of every submitted config.
WITH c AS (
  SELECT *, lower(trim(task_type)) AS task, lower(trim(loss)) AS lss FROM experiment_configs
),
r AS (
  SELECT config_id, architectures, experiments, CASE
    WHEN NOT coalesce(task IN ('classification', 'regression'), false) THEN 'unknown task_type'
    WHEN NOT coalesce((task = 'classification' AND input_dimension = 4)
                      OR (task = 'regression' AND input_dimension = 8), false)
      THEN 'input_dimension does not match the task'
    WHEN NOT coalesce((task = 'classification'
                       AND lss IN ('bce', 'binary_crossentropy', 'binary_cross_entropy'))
                      OR (task = 'regression' AND lss IN ('mse', 'mean_squared_error')), false)
      THEN 'loss does not match the task'
    WHEN preprocessing.enabled IS NULL OR preprocessing.scale_features IS NULL
      THEN 'preprocessing flags missing'
    WHEN architectures IS NULL OR len(architectures) = 0 THEN 'no architectures'
    WHEN NOT coalesce(list_bool_and(list_transform(architectures, lambda a: coalesce(
           a IS NOT NULL AND a.name IS NOT NULL AND a.layers IS NOT NULL AND len(a.layers) > 0
           AND list_bool_and(list_transform(a.layers, lambda l: coalesce(
                 l IS NOT NULL AND lower(trim(l.type)) = 'dense' AND l.units >= 1
                 AND lower(trim(l.activation)) IN ('relu', 'sigmoid', 'tanh', 'linear'), false)))
           AND a.layers[-1].units = 1, false))), false)
      THEN 'invalid architecture or layer'
    WHEN experiments.optimizers IS NULL OR len(experiments.optimizers) = 0 THEN 'no optimizers'
    WHEN NOT coalesce(list_bool_and(list_transform(experiments.optimizers, lambda o: coalesce(
           lower(trim(o)) IN ('sgd', 'momentum', 'adabelief', 'momentum_sgd', 'momentumsgd'),
           false))), false)
      THEN 'unknown optimizer'
    WHEN experiments.learning_rates IS NULL OR len(experiments.learning_rates) = 0
         OR NOT list_bool_and(list_transform(experiments.learning_rates, lambda x: x IS NOT NULL))
      THEN 'no learning rates'
    WHEN experiments.batch_sizes IS NULL OR len(experiments.batch_sizes) = 0
         OR NOT list_bool_and(list_transform(experiments.batch_sizes, lambda x: x IS NOT NULL))
      THEN 'no batch sizes'
    WHEN NOT coalesce(experiments.epochs >= 1, false) THEN 'epochs below 1'
    WHEN NOT coalesce(experiments.patience >= 1, false) THEN 'patience below 1'
    WHEN NOT coalesce(experiments.min_delta >= 0, false) THEN 'negative min_delta'
    WHEN NOT coalesce(experiments.min_epochs_before_early_stop >= 0
                      AND experiments.min_epochs_before_early_stop <= experiments.epochs, false)
      THEN 'warm-up outside 0..epochs'
    WHEN experiments.early_stopping IS NULL THEN 'early_stopping missing'
  END AS reason
  FROM c
)
SELECT config_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN (len(architectures) * len(experiments.optimizers)
            * len(experiments.learning_rates) * len(experiments.batch_sizes))::BIGINT END AS grid_size
FROM r
