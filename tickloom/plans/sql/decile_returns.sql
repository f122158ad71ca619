-- The decile returns of the stored signals.
SELECT strategy AS model_id, date, weighting, bucket, stocks, ret FROM {{bucket_return_rule: model_strategies}}
