-- Daily index percentages compounded between Chinese period ends.
WITH texts AS (
  SELECT DISTINCT index_id, trade_date AS date, rtrim(trim(ret, ' '), '%') AS number FROM index_daily
), days AS (
  SELECT index_id, date, TRY_CAST(number AS DOUBLE) / 100 AS ret FROM texts
  WHERE regexp_full_match(number, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AND isfinite(ret) AND ret > -1
), closing AS (
  SELECT index_id, freq, date, lag(date) OVER (PARTITION BY index_id, freq ORDER BY date) AS previous
  FROM days JOIN cn_period_calendar USING (date)
), compounded AS (
  SELECT c.index_id, freq, c.date, product(1 + d.ret) - 1 AS trailing_ret
  FROM closing c LEFT JOIN days d ON d.index_id = c.index_id AND d.date > c.previous AND d.date <= c.date
  GROUP BY ALL
)
SELECT *, lead(trailing_ret, 2) OVER (PARTITION BY index_id, freq ORDER BY date) AS next_ret FROM compounded
