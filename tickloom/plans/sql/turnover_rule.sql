-- Turnover of the long-short portfolios of the signals in the input.
WITH positions AS (
  SELECT strategy, date, stock_id, next_ret, unnest(['ew', 'vw']) AS weighting,
         if(bucket = 9, 1, -1) * unnest([ew_weight, vw_weight]) AS w
  FROM {{holding_rule: given}} WHERE bucket IN (0, 9)
), books AS (
  SELECT strategy, weighting, date, 1 + sum(w * next_ret) AS worth FROM positions GROUP BY ALL
), dates AS (
  SELECT strategy, weighting, date, worth IS NULL AS skipped, count(*) OVER earlier AS earlier_dates,
         max(date) FILTER (worth IS NOT NULL) OVER earlier AS previous,
         last_value(worth IGNORE NULLS) OVER earlier AS previous_worth
  FROM (SELECT DISTINCT strategy, date, unnest(['ew', 'vw']) AS weighting FROM given)
  LEFT JOIN books USING (strategy, weighting, date)
  WINDOW earlier AS (PARTITION BY strategy, weighting ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), drifted AS (
  SELECT d.strategy, d.weighting, d.date, stock_id, w * (1 + next_ret) / nullif(previous_worth, 0) AS v
  FROM dates d JOIN positions p ON p.strategy = d.strategy AND p.weighting = d.weighting AND p.date = d.previous
), traded AS (
  SELECT strategy, weighting, date, sum(abs(coalesce(w, 0) - coalesce(v, 0))) / 2 AS amount
  FROM positions FULL JOIN drifted USING (strategy, weighting, date, stock_id) GROUP BY ALL
)
SELECT strategy, weighting, date,
       CASE WHEN skipped OR previous IS NULL THEN 0 WHEN abs(previous_worth) > 1e-12 THEN amount END AS turnover
FROM dates LEFT JOIN traded USING (strategy, weighting, date) WHERE earlier_dates > 0
