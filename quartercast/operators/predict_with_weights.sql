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
windows AS (
    SELECT company, k, n, lo, span,
           LIST(scaled) OVER (PARTITION BY company ORDER BY k
                              ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) AS recent,
           COALESCE(LEAD(window_end) OVER (PARTITION BY company ORDER BY k),
                    last_end + 7) AS target_end
    FROM hscaled
),
frames AS (
    SELECT m.version, m.company, m.look_back, m.epochs, m.batch_size, m.weights,
           CAST(w.k - m.look_back + 1 AS INTEGER) AS frame, w.target_end, w.lo, w.span,
           w.recent[-m.look_back:] AS features
    FROM model_weights m JOIN windows w ON w.company = m.company
    WHERE w.n >= m.look_back AND w.k >= m.look_back - 1
),
gated AS (
    SELECT *, list_transform(range(0, 12), lambda r:
        list_reduce(list_transform(list_zip(weights.kernel[r + 1], features), lambda z: z[1] * z[2]),
                    lambda a, b: a + b) + weights.bias[r + 1]) AS gates FROM frames
),
predicted AS (
    SELECT *, list_reduce(list_transform(list_zip(weights.dense, list_transform(range(0, 4), lambda u:
        (1.0 / (1.0 + exp(-gates[u + 9])))
        * tanh((1.0 / (1.0 + exp(-gates[u + 1]))) * tanh(gates[u + 5])))), lambda z: z[1] * z[2]),
        lambda a, b: a + b) + weights.dense_bias AS scaled_prediction FROM gated
)
SELECT version, company, look_back, epochs, batch_size, frame, target_end, scaled_prediction,
       scaled_prediction * span + lo AS prediction
FROM predicted
