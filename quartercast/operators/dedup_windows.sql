WITH dedup AS (
    SELECT DISTINCT company, rolling_quarter, window_start, window_end FROM window_store
)
SELECT * FROM dedup
