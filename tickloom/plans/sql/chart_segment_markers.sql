-- The weekly Chinese charts with lines on days 4, 10 and 13.
WITH plain AS (SELECT * FROM {{bar_pixel_rule: cn_heights}}), marked AS (
  SELECT series, ws, stock_id, date, price_rows, volume_rows, x, y FROM plain
  UNION ALL
  SELECT series, ws, stock_id, date, price_rows, volume_rows, 3 * day + 1, unnest(range(price_rows))
  FROM cn_heights WHERE reason IS NULL AND day IN (4, 10, 13)
)
SELECT stock_id, date, lit_count, image_md5 FROM {{image_rule: marked}}
