-- The annualized summary of the strategies in the input.
WITH periods AS (
  SELECT *, CASE freq WHEN 'week' THEN 52 WHEN 'month' THEN 12 ELSE 4 END AS per_year,
         CASE freq WHEN 'week' THEN 4 WHEN 'month' THEN 1 ELSE 1 / 3 END AS per_month
  FROM {{bucket_return_rule: given}} LEFT JOIN {{turnover_rule: given}} USING (strategy, weighting, date)
)
SELECT strategy, weighting, bucket, count(*) AS periods, avg(ret) * per_year AS ann_ret,
       stddev_samp(ret) * sqrt(per_year) AS ann_std, if(ann_std >= 1e-12, ann_ret / ann_std, NULL) AS sharpe,
       if(bucket = 'H-L', avg(turnover) * per_month, NULL) AS monthly_turnover
FROM periods GROUP BY strategy, weighting, bucket, per_year, per_month
