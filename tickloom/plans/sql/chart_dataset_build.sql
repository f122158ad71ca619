-- The labelled weekly Chinese bar charts.
SELECT stock_id, date, lit_count, image_md5, ret_week, ewma_var, market_cap
FROM {{bar_chart_rule: cn_heights}} JOIN cn_panel USING (stock_id, date)
