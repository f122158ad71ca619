-- The labelled weekly 20-day Chinese sequences.
WITH sequence_anchors AS (
  SELECT *, stock_id AS series, 20 AS ws, if(ret_week IS NULL, NULL, 39) AS taken FROM cn_panel
)
SELECT stock_id, date, day AS step, w.open, w.high, w.low, w.close, ma, w.vol, ret_week, ewma_var
FROM {{window_rule: sequence_anchors}} w JOIN cn_panel USING (stock_id, date) WHERE reason IS NULL
