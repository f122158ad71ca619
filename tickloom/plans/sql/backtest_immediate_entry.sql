-- The backtest of the stored signals on the period that starts at once.
WITH immediate AS (
  SELECT model_id AS strategy, freq, stock_id, date, up_prob, period_ret AS next_ret, r.market_cap, 0 AS fee
  FROM stored_signals JOIN period_return_tables r USING (freq, stock_id, date)
  WHERE market = 'US' AND r.market_cap IS NOT NULL
)
SELECT strategy AS model_id, * EXCLUDE (strategy) FROM {{backtest_rule: immediate}}
