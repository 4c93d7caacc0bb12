-- Grid points of every config in nested list order.
WITH a AS (
  SELECT config_id, problem_name, experiments, architectures[ia].name AS architecture, ia,
         len(experiments.optimizers) AS no, len(experiments.learning_rates) AS nl,
         len(experiments.batch_sizes) AS nb
  FROM experiment_configs,
       LATERAL (SELECT unnest(generate_series(1, len(architectures))) AS ia)
),
o AS (SELECT a.*, io FROM a, LATERAL (SELECT unnest(generate_series(1, no)) AS io)),
l AS (SELECT o.*, il FROM o, LATERAL (SELECT unnest(generate_series(1, nl)) AS il)),
b AS (SELECT l.*, ib FROM l, LATERAL (SELECT unnest(generate_series(1, nb)) AS ib))
SELECT config_id,
       ((((ia - 1) * no + (io - 1)) * nl + (il - 1)) * nb + (ib - 1))::INTEGER AS grid_pos,
       problem_name, architecture,
       CASE WHEN lower(trim(experiments.optimizers[io])) IN ('momentum_sgd', 'momentumsgd')
            THEN 'momentum' ELSE lower(trim(experiments.optimizers[io])) END AS optimizer,
       experiments.learning_rates[il] AS learning_rate, experiments.batch_sizes[ib] AS batch
FROM b
