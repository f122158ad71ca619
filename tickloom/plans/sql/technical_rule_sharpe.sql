-- Annualized performance of the technical rules.
WITH sides AS (
  SELECT rule_id, freq, CASE freq WHEN 'week' THEN 52 WHEN 'month' THEN 12 WHEN 'quarter' THEN 4 END AS per_year,
         unnest(['ew', 'vw']) AS weighting, unnest([if(isfinite(r), r, NULL) FOR r IN [ew_ret, vw_ret]]) AS ret
  FROM (SELECT DISTINCT * FROM rule_returns) WHERE per_year IS NOT NULL
)
SELECT rule_id, freq, weighting, count(ret) AS periods, avg(ret) * per_year AS ann_ret,
       stddev_samp(ret) * sqrt(per_year) AS ann_std, if(ann_std >= 1e-12, ann_ret / ann_std, NULL) AS sharpe
FROM sides GROUP BY rule_id, freq, weighting, per_year
