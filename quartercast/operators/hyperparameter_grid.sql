WITH trial_grid AS (
    SELECT CAST((DENSE_RANK() OVER (ORDER BY c.company) - 1) * 24
                + (ROW_NUMBER() OVER (PARTITION BY c.company ORDER BY l, e, b) - 1) AS BIGINT) AS trial_id,
           c.company, CAST(l AS INTEGER) AS look_back, CAST(e AS INTEGER) AS epochs,
           CAST(b AS INTEGER) AS batch_size
    FROM (SELECT DISTINCT company FROM window_store) c
    CROSS JOIN (VALUES (5), (15), (25)) lb(l)
    CROSS JOIN (VALUES (50), (100)) ep(e)
    CROSS JOIN (VALUES (10), (30), (50), (100)) bs(b)
)
SELECT trial_id, company, look_back, epochs, batch_size,
       CAST(NULL AS DOUBLE) AS train_rmse, CAST(NULL AS DOUBLE) AS test_rmse
FROM trial_grid
