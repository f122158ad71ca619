-- The turnover of the stored signals.
SELECT strategy AS model_id, weighting, date, turnover FROM {{turnover_rule: model_strategies}}
