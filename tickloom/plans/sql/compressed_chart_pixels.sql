-- The lit pixels of the 5-bar charts of compressed US histories.
WITH compressed AS (
  SELECT *, {span: span, stock_id: stock_id, date: date} AS series, 5 AS ws, bar AS row_no,
         if(bar = 4, count(*) OVER (PARTITION BY span, stock_id, date), NULL) AS taken
  FROM resampled_bars
), drawn AS (
  SELECT * REPLACE (NULL::DOUBLE AS prev_close) FROM {{window_rule: compressed}}
), compressed_heights AS (
  SELECT * FROM {{height_rule: drawn}}
)
SELECT series.span, stock_id, date, ewma_var, x, y
FROM {{bar_pixel_rule: compressed_heights}} JOIN us_panel USING (stock_id, date)
