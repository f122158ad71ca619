-- The pixel heights of the kept weekly Chinese windows.
SELECT stock_id, date, day, y_open, y_high, y_low, y_close, y_ma, vol_height FROM cn_heights WHERE reason IS NULL
