-- Each model's Sharpe ratio among those of the rules.
SELECT model_id, weighting, m.sharpe, count(r.sharpe) AS rules,
       if(m.sharpe IS NULL, NULL, count(*) FILTER (r.sharpe > m.sharpe)) AS better_rules,
       median(r.sharpe) AS median_rule_sharpe, max(r.sharpe) AS best_rule_sharpe
FROM backtest_summary m JOIN (SELECT DISTINCT model_id, freq FROM signal_returns) USING (model_id)
LEFT JOIN technical_rule_sharpe r USING (freq, weighting)
WHERE bucket = 'H-L' GROUP BY model_id, weighting, m.sharpe
