-- Mean rank correlations of signals with characteristics.
WITH matched AS (
  SELECT {signal: s.name, characteristic: c.name} AS strategy, date, s.value AS x, c.value AS y
  FROM research_values s JOIN research_values c USING (stock_id, date)
  WHERE regexp_matches(s.name, '^i[0-9]') AND NOT regexp_matches(c.name, '^(i[0-9]|future)')
), pairs AS (
  SELECT * FROM matched WHERE year(date) >= 2024 AND x IS NOT NULL AND y IS NOT NULL
)
SELECT strategy.signal, strategy.characteristic, count(spearman) AS dates, avg(spearman) AS mean_corr
FROM (SELECT DISTINCT strategy FROM matched) LEFT JOIN {{correlation_rule: pairs}} USING (strategy) GROUP BY ALL
