-- The lit pixels of the weekly Chinese bar charts.
SELECT stock_id, date, ewma_var, ret_week, market_cap, x, y
FROM {{bar_pixel_rule: cn_heights}} JOIN cn_panel USING (stock_id, date)
