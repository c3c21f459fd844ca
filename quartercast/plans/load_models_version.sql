WITH current_v AS (
    SELECT version FROM model_versions ORDER BY published_at DESC, version DESC LIMIT 1
),
scores AS (
    SELECT version, company, look_back, epochs, batch_size,
           arg_min(train_rmse, trial_id) AS train_rmse, arg_min(test_rmse, trial_id) AS test_rmse
    FROM trial_ledger WHERE version = (SELECT version FROM current_v)
    GROUP BY version, company, look_back, epochs, batch_size
)
SELECT w.version, w.company, w.look_back, w.epochs, w.batch_size, s.train_rmse, s.test_rmse, w.weights
FROM model_weights w
LEFT JOIN scores s ON s.version = w.version AND s.company = w.company AND s.look_back = w.look_back
                  AND s.epochs = w.epochs AND s.batch_size = w.batch_size
WHERE w.version = (SELECT version FROM current_v)
