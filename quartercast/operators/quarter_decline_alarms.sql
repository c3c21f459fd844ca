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
),
latest AS (
    SELECT *, MAX(window_end) OVER (PARTITION BY company) AS last_end FROM history
),
chosen AS (
    SELECT company, window_end, rolling_quarter, prior_quarter, qoq_change,
           ROW_NUMBER() OVER (PARTITION BY company
               ORDER BY qoq_change, rolling_quarter, prior_quarter) AS rn
    FROM latest
    WHERE window_end = last_end AND qoq_change IS NOT NULL
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY qoq_change, company) AS INTEGER) AS rank,
       company, window_end, rolling_quarter, prior_quarter, qoq_change
FROM chosen WHERE rn = 1
ORDER BY qoq_change, company
LIMIT 20
