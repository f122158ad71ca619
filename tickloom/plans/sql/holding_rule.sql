-- Decile holdings of the signals in the input, per strategy and date.
WITH ranked AS (
  SELECT *, rank() OVER (section ORDER BY up_prob) - 1 AS smaller, count(*) OVER section AS n,
         quantile_cont(up_prob, [0.1, 0.9]) OVER section AS tails
  FROM given WINDOW section AS (PARTITION BY strategy, date)
), sorted AS (
  SELECT * EXCLUDE (smaller, n, tails), if(smaller = 0, 0, (10 * smaller - 1) // (n - 1)) AS bucket
  FROM ranked WHERE tails[2] - tails[1] > 1e-15
)
SELECT *, 1 / count(*) OVER book AS ew_weight,
       coalesce(market_cap / nullif(sum(market_cap) OVER book, 0), 0) AS vw_weight
FROM sorted WINDOW book AS (PARTITION BY strategy, date, bucket)
