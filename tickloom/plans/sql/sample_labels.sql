-- Labels of the weekly US panel rows for every horizon.
SELECT stock_id, date, horizon, horizon_ret,
       CASE WHEN horizon_ret IS NULL THEN 2 WHEN horizon_ret > 0 THEN 1 ELSE 0 END AS label,
       if(coalesce(ewma_var, 0) = 0, 0, horizon_ret / ewma_var) AS tstat
FROM (
  SELECT *, unnest([0, 5, 20, 60, 65, 180, 250, 260]) AS horizon,
         unnest([ret, ret_5d, ret_20d, ret_60d, ret_65d, ret_180d, ret_250d, ret_260d]) AS horizon_ret
  FROM us_period_ends WHERE freq = 'week'
)
