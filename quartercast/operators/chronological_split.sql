WITH dedup AS (
    SELECT DISTINCT company, rolling_quarter, window_start, window_end FROM window_store
),
series AS (
    SELECT company, window_start, window_end, rolling_quarter,
           CAST(ROW_NUMBER() OVER (PARTITION BY company
               ORDER BY window_end, rolling_quarter ASC NULLS FIRST, window_start) - 1 AS INTEGER)
               AS position,
           COUNT(*) OVER (PARTITION BY company) AS n,
           CAST(floor(COUNT(*) OVER (PARTITION BY company) * 67 / 100) AS INTEGER) AS n_train,
           MIN(rolling_quarter) OVER (PARTITION BY company) AS lo_dec,
           MAX(rolling_quarter) OVER (PARTITION BY company) AS hi_dec,
           COUNT(*) FILTER (WHERE rolling_quarter IS NULL) OVER (PARTITION BY company) AS n_null
    FROM dedup
),
scaled AS (
    SELECT *,
           CASE WHEN position < n_train THEN 'train' ELSE 'test' END AS part,
           CASE WHEN position < n_train THEN position ELSE position - n_train END AS idx,
           CASE WHEN position < n_train THEN n_train ELSE n - n_train END AS m,
           CAST(lo_dec AS DOUBLE) AS lo,
           CASE WHEN hi_dec = lo_dec THEN 1.0 ELSE CAST(hi_dec - lo_dec AS DOUBLE) END AS span,
           CAST(rolling_quarter - lo_dec AS DOUBLE)
             / CASE WHEN hi_dec = lo_dec THEN 1.0 ELSE CAST(hi_dec - lo_dec AS DOUBLE) END AS scaled
    FROM series
)
SELECT company, position, part, window_end, rolling_quarter FROM scaled
