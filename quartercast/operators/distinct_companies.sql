SELECT company, COUNT(DISTINCT (window_start, window_end)) AS n_windows
FROM window_store GROUP BY company
