-- The pixel heights of the weekly Chinese windows.
WITH drawn AS (SELECT * REPLACE (NULL::DOUBLE AS prev_close) FROM cn_windows)
SELECT * FROM {{height_rule: drawn}}
