WITH current_v AS (
    SELECT version FROM model_versions ORDER BY published_at DESC, version DESC LIMIT 1
)
SELECT version, company, trial_id, look_back, epochs, batch_size, train_rmse, test_rmse
    FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY company ORDER BY
                  CASE WHEN test_rmse IS NULL OR isnan(test_rmse) THEN 1 ELSE 0 END,
                  CASE WHEN isnan(test_rmse) THEN NULL ELSE test_rmse END, trial_id) AS rn
        FROM trial_ledger
        WHERE version = (SELECT version FROM current_v) AND train_rmse IS NOT NULL
    ) WHERE rn = 1
