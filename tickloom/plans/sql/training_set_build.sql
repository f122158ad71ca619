-- In-sample 5-day US charts with their targets.
SELECT CASE freq WHEN 'week' THEN 5 WHEN 'month' THEN 20 ELSE 60 END AS pw, stock_id, date, image_md5,
       if(period_ret > 0, 1, 0) AS label, period_ret AS raw_ret, period_ret / sqrt(ewma_var) AS vol_adjust_ret
FROM {{bar_chart_rule: us_five_day_heights}} JOIN us_period_ends USING (stock_id, date)
WHERE ewma_var IS DISTINCT FROM 0
  AND date < CASE freq WHEN 'week' THEN DATE '2023-12-24' WHEN 'month' THEN DATE '2023-12-01' ELSE DATE '2023-10-01' END
