-- The backtest of the stored signals on each date's largest stocks.
WITH sized AS (
  SELECT model_id, stock_id, date, unnest([500, 20]) AS top_n,
         row_number() OVER (PARTITION BY model_id, date ORDER BY abs(market_cap) DESC, stock_id) AS size_rank
  FROM stored_signals WHERE market_cap IS NOT NULL
), largest AS (
  SELECT *, {model_id: model_id, top_n: top_n} AS strategy, 0 AS fee
  FROM sized JOIN signal_returns USING (model_id, stock_id, date) WHERE size_rank <= top_n
)
SELECT unnest(strategy), * EXCLUDE (strategy) FROM {{backtest_rule: largest}}
