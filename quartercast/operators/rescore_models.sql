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
),
framed AS (
    SELECT company, part, idx, m, scaled AS label, span,
           LIST(scaled) OVER (PARTITION BY company, part ORDER BY idx
                              ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) AS hist
    FROM scaled WHERE n_null = 0
),
samples AS (
    SELECT w.version, w.company, w.look_back, w.epochs, w.batch_size, w.weights, f.part,
           f.label, f.span, f.hist[-w.look_back:] AS features
    FROM model_weights w JOIN framed f ON f.company = w.company
    WHERE f.idx >= w.look_back AND f.idx <= f.m - 2
),
gated AS (
    SELECT *, list_transform(range(0, 12), lambda r:
        list_reduce(list_transform(list_zip(weights.kernel[r + 1], features), lambda z: z[1] * z[2]),
                    lambda a, b: a + b) + weights.bias[r + 1]) AS gates FROM samples
),
predicted AS (
    SELECT *, list_reduce(list_transform(list_zip(weights.dense, list_transform(range(0, 4), lambda u:
        (1.0 / (1.0 + exp(-gates[u + 9])))
        * tanh((1.0 / (1.0 + exp(-gates[u + 1]))) * tanh(gates[u + 5])))), lambda z: z[1] * z[2]),
        lambda a, b: a + b) + weights.dense_bias AS forecast FROM gated
),
scores AS (
    SELECT version, company, look_back, epochs, batch_size,
           sqrt(AVG(((forecast - label) * span) * ((forecast - label) * span)) FILTER (WHERE part = 'train')) AS train_rmse,
           sqrt(AVG(((forecast - label) * span) * ((forecast - label) * span)) FILTER (WHERE part = 'test')) AS test_rmse
    FROM predicted GROUP BY version, company, look_back, epochs, batch_size
)
SELECT w.version, w.company, w.look_back, w.epochs, w.batch_size, s.train_rmse, s.test_rmse
FROM model_weights w
LEFT JOIN scores s ON s.version = w.version AND s.company = w.company AND s.look_back = w.look_back
                  AND s.epochs = w.epochs AND s.batch_size = w.batch_size
