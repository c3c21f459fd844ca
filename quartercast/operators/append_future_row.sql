WITH dedup AS (
    SELECT DISTINCT company, rolling_quarter, window_start, window_end FROM window_store
),
history AS (
SELECT cur.company, cur.window_start, cur.window_end, cur.rolling_quarter,
       prev.rolling_quarter AS prior_quarter,
       CAST(cur.rolling_quarter - prev.rolling_quarter AS DOUBLE)
         / NULLIF(CAST(cur.rolling_quarter + prev.rolling_quarter AS DOUBLE), 0) AS qoq_change
FROM dedup cur
JOIN dedup prev ON prev.company = cur.company AND prev.window_end = cur.window_start
)
SELECT company, window_start, window_end, rolling_quarter, prior_quarter, qoq_change FROM history
UNION ALL
SELECT company, MAX(window_start) + 7, MAX(window_end) + 7,
       CAST(NULL AS DECIMAL(38,2)), CAST(NULL AS DECIMAL(38,2)), CAST(NULL AS DOUBLE)
FROM history GROUP BY company HAVING COUNT(*) > 10
