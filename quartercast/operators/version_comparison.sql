WITH old_best AS (
    SELECT version, company, trial_id, look_back, epochs, batch_size, train_rmse, test_rmse
    FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY company ORDER BY
                  CASE WHEN test_rmse IS NULL OR isnan(test_rmse) THEN 1 ELSE 0 END,
                  CASE WHEN isnan(test_rmse) THEN NULL ELSE test_rmse END, trial_id) AS rn
        FROM trial_ledger
        WHERE version = '05_18_2022' AND train_rmse IS NOT NULL
    ) WHERE rn = 1
),
new_best AS (
    SELECT version, company, trial_id, look_back, epochs, batch_size, train_rmse, test_rmse
    FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY company ORDER BY
                  CASE WHEN test_rmse IS NULL OR isnan(test_rmse) THEN 1 ELSE 0 END,
                  CASE WHEN isnan(test_rmse) THEN NULL ELSE test_rmse END, trial_id) AS rn
        FROM trial_ledger
        WHERE version = '09_14_2022' AND train_rmse IS NOT NULL
    ) WHERE rn = 1
)
SELECT COALESCE(o.company, n.company) AS company, o.test_rmse AS old_test_rmse,
       n.test_rmse AS new_test_rmse,
       CASE WHEN o.test_rmse IS NOT NULL AND NOT isnan(o.test_rmse)
             AND n.test_rmse IS NOT NULL AND NOT isnan(n.test_rmse)
            THEN o.test_rmse - n.test_rmse END AS improvement
FROM old_best o FULL OUTER JOIN new_best n ON o.company = n.company
