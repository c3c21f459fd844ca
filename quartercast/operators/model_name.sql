SELECT version, trial_id, company,
       (CASE WHEN strpos(company, '.') > 0 THEN substr(company, 1, strpos(company, '.') - 1) ELSE company END)
       || '_lookback' || CAST(look_back AS VARCHAR) || '_epoch' || CAST(epochs AS VARCHAR)
       || '_batch' || CAST(batch_size AS VARCHAR) AS model_name
FROM trial_ledger
