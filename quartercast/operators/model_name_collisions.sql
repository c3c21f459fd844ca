WITH named AS (
    SELECT version, company, (CASE WHEN strpos(company, '.') > 0 THEN substr(company, 1, strpos(company, '.') - 1) ELSE company END)
       || '_lookback' || CAST(look_back AS VARCHAR) || '_epoch' || CAST(epochs AS VARCHAR)
       || '_batch' || CAST(batch_size AS VARCHAR) AS model_name FROM trial_ledger
)
SELECT version, model_name, COUNT(DISTINCT company) AS n_companies,
       list_sort(list(DISTINCT company)) AS companies
FROM named GROUP BY version, model_name HAVING COUNT(DISTINCT company) > 1
