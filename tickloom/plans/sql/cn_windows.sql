-- The weekly 20-day windows of Chinese stocks.
WITH cn_anchors AS (
  SELECT *, stock_id AS series, 20 AS ws, if(list_contains(ends, 'week'), if(row_no >= 40, 40, 20), NULL) AS taken
  FROM cn_days
)
SELECT * FROM {{window_rule: cn_anchors}}
