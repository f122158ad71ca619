-- The stored signals as strategies without fees.
SELECT *, model_id AS strategy, 0 AS fee FROM signal_returns
