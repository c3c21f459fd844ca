WITH current_v AS (
    SELECT version FROM model_versions ORDER BY published_at DESC, version DESC LIMIT 1
),
dedup AS (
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
best AS (
    SELECT version, company, trial_id, look_back, epochs, batch_size, train_rmse, test_rmse
    FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY company ORDER BY
                  CASE WHEN test_rmse IS NULL OR isnan(test_rmse) THEN 1 ELSE 0 END,
                  CASE WHEN isnan(test_rmse) THEN NULL ELSE test_rmse END, trial_id) AS rn
        FROM trial_ledger
        WHERE version = (SELECT version FROM current_v) AND train_rmse IS NOT NULL
    ) WHERE rn = 1
),
chosen AS (
    SELECT DISTINCT ON (m.company, m.look_back, m.epochs, m.batch_size)
           m.company, m.look_back, m.weights
    FROM model_weights m
    JOIN best b ON b.company = m.company AND b.look_back = m.look_back AND b.epochs = m.epochs
               AND b.batch_size = m.batch_size
    WHERE m.version = (SELECT version FROM current_v)
),
windows AS (
    SELECT company, k, n, lo, span,
           LIST(scaled) OVER (PARTITION BY company ORDER BY k
                              ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) AS recent
    FROM hscaled
),
frames AS (
    SELECT c.company, c.look_back, c.weights, w.k + 1 AS k, w.lo, w.span,
           w.recent[-c.look_back:] AS features
    FROM chosen c JOIN windows w ON w.company = c.company
    WHERE w.n >= c.look_back AND w.k >= c.look_back - 1
),
gated AS (
    SELECT *, list_transform(range(0, 12), lambda r:
        list_reduce(list_transform(list_zip(weights.kernel[r + 1], features), lambda z: z[1] * z[2]),
                    lambda a, b: a + b) + weights.bias[r + 1]) AS gates FROM frames
),
preds AS (
    SELECT company, k, (list_reduce(list_transform(list_zip(weights.dense, list_transform(range(0, 4), lambda u:
        (1.0 / (1.0 + exp(-gates[u + 9])))
        * tanh((1.0 / (1.0 + exp(-gates[u + 1]))) * tanh(gates[u + 5])))), lambda z: z[1] * z[2]),
        lambda a, b: a + b) + weights.dense_bias) * span + lo AS prediction
    FROM gated
),
modelled AS (
    SELECT h.company, MAX(h.n) AS n, MAX(h.window_start) AS last_start, MAX(h.window_end) AS last_end
    FROM hscaled h JOIN chosen c ON c.company = h.company
    WHERE h.n >= c.look_back
    GROUP BY h.company
),
all_rows AS (
    SELECT company, window_start, window_end, rolling_quarter, prior_quarter, qoq_change, k,
           FALSE AS ahead
    FROM hseries
    UNION ALL
    SELECT company, last_start + 7, last_end + 7, CAST(NULL AS DECIMAL(38,2)),
           CAST(NULL AS DECIMAL(38,2)), CAST(NULL AS DOUBLE), CAST(n AS INTEGER), TRUE
    FROM modelled
),
forecast AS (
    SELECT r.*, COALESCE(p.prediction, 0.0) AS predicted_quarter
    FROM all_rows r LEFT JOIN preds p ON p.company = r.company AND p.k = r.k
),
scored AS (
    SELECT f.company, f.k, f.ahead, c.look_back, f.rolling_quarter, f.predicted_quarter,
           LAG(f.rolling_quarter) OVER (PARTITION BY f.company ORDER BY f.k) AS prev
    FROM forecast f JOIN chosen c ON c.company = f.company
    WHERE f.company IN (SELECT company FROM modelled)
)
SELECT company, COUNT(*) AS n,
       sqrt(AVG((predicted_quarter - CAST(rolling_quarter AS DOUBLE))
                * (predicted_quarter - CAST(rolling_quarter AS DOUBLE)))) AS model_rmse,
       sqrt(AVG(CAST(rolling_quarter - prev AS DOUBLE) * CAST(rolling_quarter - prev AS DOUBLE))) AS naive_rmse
FROM scored
WHERE k >= look_back AND NOT ahead
GROUP BY company
