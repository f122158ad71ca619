-- Weekly 5-day US bar charts whose prices fill all 32 rows; -1 volume rows leave no gap below them.
WITH weekly_anchors AS (
  SELECT *, stock_id AS series, 5 AS ws, if(list_contains(ends, 'week'), 5, NULL) AS taken FROM us_days
), ranges AS (
  SELECT *, min(least(open, high, low, close)) OVER anchor AS lo, max(greatest(open, high, low, close)) OVER anchor AS hi
  FROM {{window_rule: weekly_anchors}} WINDOW anchor AS (PARTITION BY stock_id, date)
), price_heights AS (
  SELECT series, ws, stock_id, date, reason, day, 32 AS price_rows, -1 AS volume_rows,
         round_even(round((COLUMNS('^(open|high|low|close)$') - lo) * 31 / (hi - lo), 9), 0)::INT AS 'y_\1',
         NULL::INT AS y_ma, NULL::INT AS vol_height
  FROM ranges WHERE hi - lo >= 1e-9
)
SELECT stock_id, date, lit_count, image_md5 FROM {{bar_chart_rule: price_heights}}
