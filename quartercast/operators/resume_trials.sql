WITH first_open AS (
    SELECT version, MIN(trial_id) FILTER (WHERE train_rmse IS NULL) AS first_id
    FROM trial_ledger GROUP BY version
)
SELECT t.version, t.trial_id, t.company, t.look_back, t.epochs, t.batch_size
FROM trial_ledger t JOIN first_open f ON t.version = f.version
WHERE f.first_id IS NULL OR t.trial_id >= f.first_id
