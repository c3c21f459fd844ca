SELECT version, COUNT(*) AS total_trials,
       COUNT(*) FILTER (WHERE train_rmse IS NULL) AS unfinished,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE train_rmse IS NULL) AS DOUBLE) / COUNT(*) AS done_fraction
FROM trial_ledger GROUP BY version
