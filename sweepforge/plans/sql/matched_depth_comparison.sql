-- Current runs that differ only in architecture, with their convergence and final losses.
WITH {{current_runs}},
kept AS (SELECT * FROM m WHERE architecture IN ('A1', 'A2')),
g AS (
  SELECT config_id, optimizer, learning_rate, batch, count(*) AS n, count(DISTINCT architecture) AS nd
  FROM kept GROUP BY config_id, optimizer, learning_rate, batch
)
SELECT run_id, config_id, optimizer, learning_rate, batch, architecture, (list_position(['A1', 'A2'], architecture))::INTEGER AS position,
       (g.n = 2 AND g.nd = 2) AS complete, convergence, final_train_loss, final_val_loss
FROM kept JOIN g USING (config_id, optimizer, learning_rate, batch)
