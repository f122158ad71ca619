-- Z-scores of the Chinese sequences per scaling, year and channel.
WITH scaled AS (
  SELECT 'ret_scale' AS scaling, * EXCLUDE (ret_week, ewma_var) FROM sequence_dataset_build
  UNION ALL SELECT 'image_scale', * FROM sequence_minmax_scale
  UNION ALL SELECT 'vol_scale', * FROM sequence_vol_scale
)
SELECT scaling, stock_id, date, step,
       if(open IS NULL OR stddev_pop(open) OVER y < 1e-12, 0,
          (open - avg(open) OVER y) / stddev_pop(open) OVER y) AS open,
       if(high IS NULL OR stddev_pop(high) OVER y < 1e-12, 0,
          (high - avg(high) OVER y) / stddev_pop(high) OVER y) AS high,
       if(low IS NULL OR stddev_pop(low) OVER y < 1e-12, 0,
          (low - avg(low) OVER y) / stddev_pop(low) OVER y) AS low,
       if(close IS NULL OR stddev_pop(close) OVER y < 1e-12, 0,
          (close - avg(close) OVER y) / stddev_pop(close) OVER y) AS close,
       if(ma IS NULL OR stddev_pop(ma) OVER y < 1e-12, 0,
          (ma - avg(ma) OVER y) / stddev_pop(ma) OVER y) AS ma,
       if(vol IS NULL OR stddev_pop(vol) OVER y < 1e-12, 0,
          (vol - avg(vol) OVER y) / stddev_pop(vol) OVER y) AS vol
FROM scaled WINDOW y AS (PARTITION BY scaling, year(date))
