-- Gaps between vendor returns and close-to-close changes.
WITH filled AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY market, stock_id ORDER BY date) AS price FROM both_panels
), compared AS (
  SELECT *, abs(ret - (price / lag(price) OVER (PARTITION BY market, stock_id ORDER BY date) - 1)) AS gap FROM filled
)
SELECT market, stock_id, count(gap) AS gaps, avg(gap) AS mean_gap, stddev_samp(gap) AS std_gap, min(gap) AS min_gap,
       quantile_cont(gap, 0.25) AS q1_gap, quantile_cont(gap, 0.5) AS median_gap, quantile_cont(gap, 0.75) AS q3_gap,
       max(gap) AS max_gap
FROM compared GROUP BY ALL
