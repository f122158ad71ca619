-- Each stock's in-sample share of rises, or the market's.
WITH outcomes AS (
  SELECT stock_id, if(year(date) < 2024, if(value > 0, 1, 0), NULL) AS y FROM research_values WHERE name = 'future_ret_5d'
)
SELECT stock_id, count(y) AS is_rows, if(count(y) >= 36, 'stock', 'pooled') AS source,
       if(count(y) >= 36, avg(y), (SELECT avg(y) FROM outcomes)) AS baseline
FROM outcomes GROUP BY stock_id
