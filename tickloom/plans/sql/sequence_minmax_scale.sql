-- The Chinese sequences scaled as a chart would show them.
SELECT * FROM {{minmax_rule: sequence_dataset_build}}
