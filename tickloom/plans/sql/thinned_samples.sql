-- Monthly 60-day samples at quarter ends and in December.
WITH look AS (SELECT 60 AS ws, ['month'] AS freqs), monthly AS (
  SELECT * FROM us_panel
  SEMI JOIN (SELECT stock_id, date FROM {{us_height_rule: look}} WHERE reason IS NULL) USING (stock_id, date)
)
SELECT 'quarter' AS freq, stock_id, date, ret_quarter AS target_ret FROM monthly WHERE month(date) IN (3, 6, 9, 12)
UNION ALL SELECT 'year', stock_id, date, ret_260d FROM monthly WHERE month(date) = 12
