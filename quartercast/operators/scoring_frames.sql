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
hseries AS (
    SELECT *,
           CAST(ROW_NUMBER() OVER (PARTITION BY company
               ORDER BY window_end, rolling_quarter, prior_quarter, window_start) - 1 AS INTEGER) AS k,
           COUNT(*) OVER (PARTITION BY company) AS n,
           MIN(rolling_quarter) OVER (PARTITION BY company) AS lo_dec,
           MAX(rolling_quarter) OVER (PARTITION BY company) AS hi_dec,
           COUNT(*) FILTER (WHERE rolling_quarter IS NULL) OVER (PARTITION BY company) AS n_null,
           MAX(window_end) OVER (PARTITION BY company) AS last_end
    FROM history
),
hscaled AS (
    SELECT *,
           CAST(lo_dec AS DOUBLE) AS lo,
           CASE WHEN hi_dec = lo_dec THEN 1.0 ELSE CAST(hi_dec - lo_dec AS DOUBLE) END AS span,
           CAST(rolling_quarter - lo_dec AS DOUBLE)
             / CASE WHEN hi_dec = lo_dec THEN 1.0 ELSE CAST(hi_dec - lo_dec AS DOUBLE) END AS scaled
    FROM hseries
    WHERE n > 10 AND n_null = 0
),
framed AS (
    SELECT company, k, n,
           LIST(scaled) OVER (PARTITION BY company ORDER BY k
                              ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS features,
           COALESCE(LEAD(window_end) OVER (PARTITION BY company ORDER BY k),
                    last_end + 7) AS target_end
    FROM hscaled
)
SELECT company, CAST(k - 4 AS INTEGER) AS frame, target_end, features
FROM framed WHERE n >= 5 AND k >= 4
