-- Weekly equal-weight curves at the benchmark's volatility.
WITH weekly AS (
  SELECT *, stddev_samp(ret) OVER (PARTITION BY model_id, series) AS own,
         stddev_samp(ret) FILTER (series = 'benchmark') OVER (PARTITION BY model_id) / if(own >= 1e-12, own, NULL) AS scale
  FROM benchmark_curves WHERE weighting = 'ew' AND model_id LIKE '%R5'
)
SELECT model_id, series, date, scale, ret * scale AS scaled_ret,
       if(min(scaled_ret) OVER so_far > -1, sum(ln(if(scaled_ret > -1, 1 + scaled_ret, NULL))) OVER so_far, NULL)
         AS cum_log_ret
FROM weekly WINDOW so_far AS (PARTITION BY model_id, series ORDER BY date)
