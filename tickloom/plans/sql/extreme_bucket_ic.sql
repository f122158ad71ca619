-- Mean correlations of signals and return contributions in the top and bottom deciles.
WITH pairs AS (
  SELECT {model_id: model_id, weighting: unnest(['ew', 'vw'])} AS strategy, date, up_prob AS x,
         unnest([ew_weight, vw_weight]) * round(next_ret, 10) AS y
  FROM decile_holdings WHERE bucket IN (0, 9)
)
SELECT strategy.model_id, strategy.weighting, count(spearman) AS dates, avg(spearman) AS spearman, avg(pearson) AS pearson
FROM {{correlation_rule: pairs}} GROUP BY ALL
