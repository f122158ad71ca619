-- The backtest of the stored signals after trading costs.
WITH charged AS (SELECT *, model_id AS strategy, transaction_fee AS fee FROM signal_returns WHERE fee IS NOT NULL)
SELECT strategy AS model_id, * EXCLUDE (strategy) FROM {{backtest_rule: charged}}
