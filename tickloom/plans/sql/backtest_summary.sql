-- The backtest of the stored signals.
SELECT strategy AS model_id, * EXCLUDE (strategy) FROM {{backtest_rule: model_strategies}}
