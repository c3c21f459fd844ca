WITH trial_grid AS (
    SELECT CAST((DENSE_RANK() OVER (ORDER BY c.company) - 1) * 24
                + (ROW_NUMBER() OVER (PARTITION BY c.company ORDER BY l, e, b) - 1) AS BIGINT) AS trial_id,
           c.company, CAST(l AS INTEGER) AS look_back, CAST(e AS INTEGER) AS epochs,
           CAST(b AS INTEGER) AS batch_size
    FROM (SELECT DISTINCT company FROM window_store) c
    CROSS JOIN (VALUES (5), (15), (25)) lb(l)
    CROSS JOIN (VALUES (50), (100)) ep(e)
    CROSS JOIN (VALUES (10), (30), (50), (100)) bs(b)
),
dedup AS (
    SELECT DISTINCT company, rolling_quarter, window_start, window_end FROM window_store
),
sizes AS (
    SELECT company, COUNT(*) AS n, CAST(floor(COUNT(*) * 67 / 100) AS BIGINT) AS n_train,
           COUNT(*) FILTER (WHERE rolling_quarter IS NULL) AS n_null
    FROM dedup GROUP BY company
)
SELECT g.company, g.look_back, g.epochs, g.batch_size,
       CAST(CASE WHEN s.n_null = 0 THEN greatest(s.n_train - g.look_back - 1, 0) ELSE 0 END AS BIGINT) AS n_train,
       CAST(CASE WHEN s.n_null = 0 THEN greatest(s.n - s.n_train - g.look_back - 1, 0) ELSE 0 END AS BIGINT) AS n_test,
       (CASE WHEN s.n_null = 0 THEN greatest(s.n_train - g.look_back - 1, 0) ELSE 0 END) >= 1
       AND (CASE WHEN s.n_null = 0 THEN greatest(s.n - s.n_train - g.look_back - 1, 0) ELSE 0 END) >= 1
           AS trainable
FROM trial_grid g JOIN sizes s ON g.company = s.company
