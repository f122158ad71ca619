-- The backtest of monthly and quarterly signals on the first week and on the rest of their horizon.
WITH parts AS (
  SELECT model_id, freq, stock_id, date, up_prob, r.market_cap, 0 AS fee,
         unnest(['ret_5d', if(freq = 'month', 'ret_6_20d', 'ret_6_60d')]) AS segment,
         unnest([ret_5d, if(freq = 'month', ret_6_20d, ret_6_60d)]) AS next_ret
  FROM signal_returns JOIN period_return_tables r USING (freq, stock_id, date) WHERE market = 'US' AND freq <> 'week'
), segmented AS (
  SELECT *, {model_id: model_id, segment: segment} AS strategy FROM parts WHERE next_ret IS NOT NULL
)
SELECT unnest(strategy), * EXCLUDE (strategy) FROM {{backtest_rule: segmented}}
