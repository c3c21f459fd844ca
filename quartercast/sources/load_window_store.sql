SELECT company, rolling_quarter, window_start, window_end FROM window_store
