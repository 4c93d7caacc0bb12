-- Runs, winning epochs and mean finite validation loss per problem and optimizer.
WITH {{winners}}
SELECT problem_name,
       CASE WHEN lower(trim(optimizer)) IN ('momentum_sgd', 'momentumsgd') THEN 'momentum'
            ELSE lower(trim(optimizer)) END AS optimizer,
       count(DISTINCT run_id) AS runs, count(*) AS epochs,
       avg(val_loss) FILTER (WHERE val_loss IS NOT NULL AND isfinite(val_loss)) AS mean_val_loss
FROM w GROUP BY ALL
