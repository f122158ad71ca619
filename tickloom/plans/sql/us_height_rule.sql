-- Pixel heights of US windows for the look-backs (ws) and lists of frequencies (freqs) in the input.
WITH us_anchors AS (
  SELECT *, stock_id AS series, if(list_has_any(ends, freqs), if(row_no >= 2 * ws, 2 * ws, ws), NULL) AS taken
  FROM (SELECT *, unnest((SELECT list(g) FROM given g), max_depth := 2) FROM us_days)
), drawn AS (
  SELECT * REPLACE (NULL::DOUBLE AS prev_close) FROM {{window_rule: us_anchors}}
)
SELECT * FROM {{height_rule: drawn}}
