-- The weekly samples of the stocks that were largest in each June.
WITH june AS (
  SELECT year(period_end) AS year, period_end AS selection_date,
         if(row_number() OVER (PARTITION BY year(period_end) ORDER BY period_end) = 1, 0,
            row_number() OVER (PARTITION BY year(period_end) ORDER BY period_end DESC)) AS attempt,
         (SELECT count(*) FROM us_weekly_samples WHERE date = period_end) AS covered,
         (SELECT count(DISTINCT stock_id) FROM us_weekly_samples WHERE year(date) = year(period_end)) AS stocks
  FROM us_benchmark WHERE freq = 'week' AND month(period_end) = 6
), chosen AS (
  SELECT year, coalesce(arg_min(selection_date, attempt) FILTER (covered > stocks / 2),
                        first(selection_date ORDER BY covered DESC, attempt)) AS selection_date
  FROM june GROUP BY year
), ranked AS (
  SELECT year, selection_date, stock_id, unnest([1000, 20]) AS top_n,
         row_number() OVER (PARTITION BY year ORDER BY market_cap DESC NULLS LAST, stock_id) AS size_rank
  FROM chosen JOIN us_weekly_samples ON date = selection_date
)
SELECT top_n, s.stock_id, date, selection_date, size_rank
FROM ranked r JOIN us_weekly_samples s ON s.stock_id = r.stock_id AND year(date) = year WHERE size_rank <= top_n
