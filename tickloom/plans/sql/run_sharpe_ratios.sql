-- The Sharpe ratio of every stored long-short series.
SELECT country, model_kind, scaling, regime, ws, pw, weighting, count(r) AS periods,
       if(stddev_samp(r) >= 1e-12, avg(r) / stddev_samp(r), NULL)
         * sqrt(CASE pw WHEN 5 THEN 52 WHEN 20 THEN 12 ELSE 4 END) AS sharpe
FROM (SELECT *, if(isfinite(hl_ret), hl_ret, NULL) AS r FROM run_returns WHERE pw IN (5, 20, 60))
GROUP BY country, model_kind, scaling, regime, ws, pw, weighting
