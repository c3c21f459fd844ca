SELECT t.version, t.trial_id, t.company, t.look_back, t.epochs, t.batch_size
FROM trial_ledger t
WHERE t.train_rmse IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM model_weights w
                  WHERE w.version = t.version AND w.company = t.company AND w.look_back = t.look_back
                    AND w.epochs = t.epochs AND w.batch_size = t.batch_size)
