-- Weekly 5-day US charts of dots.
WITH days AS (
  SELECT *, 3 * day + 1 AS c, if(y_high IS NOT NULL AND y_low IS NOT NULL, volume_rows + 1, NULL) AS raised
  FROM us_five_day_heights SEMI JOIN us_weekly_samples USING (stock_id, date)
), dots AS (
  SELECT *, unnest([c, c, c - 1, c, c + 1, c, c]) AS x,
         unnest([raised + y_high, raised + y_low, raised + y_open, raised + y_open, raised + y_close,
                 volume_rows + 1 + y_ma, nullif(vol_height, 0) - 1]) AS y
  FROM days
)
SELECT stock_id, date, lit_count, image_md5 FROM {{image_rule: dots}}
