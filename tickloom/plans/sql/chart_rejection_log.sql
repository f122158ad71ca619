-- The fate of every pair of a week end and a recently listed stock.
WITH look AS (SELECT 20 AS ws, ['week'] AS freqs), outcomes AS (
  SELECT DISTINCT 'US' AS market, stock_id, date, coalesce(reason, -1) AS outcome FROM {{us_height_rule: look}}
  UNION SELECT 'CN', stock_id, date, coalesce(reason, -1) FROM cn_heights
), week_ends AS (
  SELECT 'US' AS market, period_end AS date FROM us_benchmark WHERE freq = 'week'
  UNION SELECT 'CN', date FROM cn_period_calendar WHERE freq = 'week'
), pairs AS (
  SELECT DISTINCT w.market, stock_id, w.date
  FROM week_ends w JOIN (SELECT DISTINCT market, stock_id, year(date) AS listed FROM both_panels) s
    ON s.market = w.market AND year(w.date) BETWEEN listed AND listed + 2
)
SELECT market, year(date) AS year, count(*) AS candidates, count(*) FILTER (outcome = -1) AS kept,
       count(*) FILTER (outcome IS NULL) AS reason_0, count(*) FILTER (outcome = 1) AS reason_1,
       count(*) FILTER (outcome = 2) AS reason_2, count(*) FILTER (outcome = 3) AS reason_3,
       count(*) FILTER (outcome = 5) AS reason_5
FROM pairs LEFT JOIN outcomes USING (market, stock_id, date) GROUP BY ALL
