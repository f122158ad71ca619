-- Daily correlations of signals and returns.
WITH pairs AS (SELECT model_id AS strategy, date, up_prob AS x, round(next_ret, 10) AS y FROM signal_returns)
SELECT strategy AS model_id, * EXCLUDE (strategy) FROM {{correlation_rule: pairs}}
