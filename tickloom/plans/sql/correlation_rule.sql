-- Rank and linear correlation of x and y per strategy and date.
WITH ranked AS (
  SELECT *, rank() OVER (section ORDER BY x) + count(*) OVER (section ORDER BY x) AS x_rank,
         rank() OVER (section ORDER BY y) + count(*) OVER (section ORDER BY y) AS y_rank
  FROM given WINDOW section AS (PARTITION BY strategy, date)
)
SELECT strategy, date, count(*) AS stocks,
       if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson
FROM ranked GROUP BY ALL
