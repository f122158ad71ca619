-- The decile holdings of the stored signals.
SELECT model_id, date, stock_id, up_prob, bucket, ew_weight, vw_weight, next_ret FROM {{holding_rule: model_strategies}}
