-- The summary columns of every stored record, repeats included.
SELECT problem_name, optimizer, batch, learning_rate, architecture, epochs_ran, test_metric
FROM run_records
