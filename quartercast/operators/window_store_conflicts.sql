SELECT company, window_start, window_end,
       COUNT(DISTINCT rolling_quarter) + MAX(CASE WHEN rolling_quarter IS NULL THEN 1 ELSE 0 END) AS n_values,
       MIN(rolling_quarter) AS min_total, MAX(rolling_quarter) AS max_total
FROM window_store
GROUP BY company, window_start, window_end
HAVING COUNT(DISTINCT rolling_quarter) + MAX(CASE WHEN rolling_quarter IS NULL THEN 1 ELSE 0 END) > 1
