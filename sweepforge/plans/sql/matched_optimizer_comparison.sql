-- Current runs that differ only in optimizer, with their convergence and final losses.
WITH {{current_runs}},
kept AS (SELECT * FROM m WHERE optimizer IN ('sgd', 'momentum', 'adabelief')),
g AS (
  SELECT config_id, architecture, learning_rate, batch, count(*) AS n, count(DISTINCT optimizer) AS nd
  FROM kept GROUP BY config_id, architecture, learning_rate, batch
)
SELECT run_id, config_id, architecture, learning_rate, batch, optimizer, (list_position(['sgd', 'momentum', 'adabelief'], optimizer))::INTEGER AS position,
       (g.n = 3 AND g.nd = 3) AS complete, convergence, final_train_loss, final_val_loss
FROM kept JOIN g USING (config_id, architecture, learning_rate, batch)
