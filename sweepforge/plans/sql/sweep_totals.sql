-- Totals per problem over current runs.
WITH {{current_runs}}
SELECT problem_name, count(*) AS runs, sum(epochs_ran)::BIGINT AS epochs_trained,
       count(*) FILTER (WHERE stopped_early) AS runs_stopped_early,
       avg(test_metric) FILTER (WHERE test_metric IS NOT NULL AND NOT isnan(test_metric))
         AS mean_test_metric
FROM cur GROUP BY problem_name
