WITH dedup AS (
    SELECT DISTINCT company, rolling_quarter, window_start, window_end FROM window_store
)
SELECT cur.company, cur.window_start, cur.window_end, cur.rolling_quarter,
       prev.rolling_quarter AS prior_quarter,
       CAST(cur.rolling_quarter - prev.rolling_quarter AS DOUBLE)
         / NULLIF(CAST(cur.rolling_quarter + prev.rolling_quarter AS DOUBLE), 0) AS qoq_change
FROM dedup cur
JOIN dedup prev ON prev.company = cur.company AND prev.window_end = cur.window_start
