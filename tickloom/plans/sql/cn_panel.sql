-- The Chinese panel with its row numbers and segment returns.
SELECT * FROM {{panel_rule: cn_days}}
