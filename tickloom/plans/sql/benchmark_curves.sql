-- Cumulative returns of the deciles and of the benchmark.
WITH index_rows AS (
  SELECT freq, period_end AS date, unnest(['ew', 'vw']) AS weighting, unnest([ewretx, vwretx]) AS index_ret
  FROM us_benchmark
), matched AS (
  SELECT * FROM {{bucket_return_rule: model_strategies}} JOIN index_rows USING (freq, date, weighting)
  WHERE isfinite(index_ret)
), lines AS (
  SELECT strategy AS model_id, weighting, bucket AS series, date, ret FROM matched
  UNION SELECT strategy, weighting, 'benchmark', date, index_ret FROM matched
)
SELECT *, product(1 + ret) OVER so_far - 1 AS cum_ret,
       if(min(ret) OVER so_far > -1, sum(ln(if(ret > -1, 1 + ret, NULL))) OVER so_far, NULL) AS cum_log_ret
FROM lines WINDOW so_far AS (PARTITION BY model_id, weighting, series ORDER BY date)
