-- The weekdays of three weekly calendars.
SELECT calendar, isodow(date) - 1 AS weekday, count(DISTINCT date) AS week_ends FROM (
  SELECT 'us_benchmark' AS calendar, period_end AS date FROM us_benchmark WHERE freq = 'week'
  UNION ALL SELECT 'us_observed', max(date) FROM us_bars GROUP BY date_trunc('week', date)
  UNION ALL SELECT 'cn_observed', date FROM cn_period_calendar WHERE freq = 'week'
) GROUP BY ALL
