WITH current_v AS (
    SELECT version FROM model_versions ORDER BY published_at DESC, version DESC LIMIT 1
)
SELECT version, trial_id, company, look_back, epochs, batch_size, train_rmse, test_rmse
FROM trial_ledger WHERE version = (SELECT version FROM current_v)
