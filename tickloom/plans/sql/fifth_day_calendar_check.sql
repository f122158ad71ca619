-- Every fifth US trading day against the weekly calendar.
WITH weekly AS (SELECT period_end AS date FROM us_benchmark WHERE freq = 'week'), fifth AS (
  SELECT date FROM (SELECT DISTINCT date FROM us_bars)
  WHERE date >= (SELECT min(date) FROM us_bars JOIN weekly USING (date))
  QUALIFY row_number() OVER (ORDER BY date) % 5 = 1
), dates AS (
  SELECT date, weekly.date IS NOT NULL AS in_weekly, fifth.date IS NOT NULL AS in_fifth
  FROM weekly FULL JOIN fifth USING (date)
)
SELECT *,
       if(in_weekly = in_fifth, NULL, row_number() OVER (PARTITION BY in_weekly, in_fifth ORDER BY date)) AS mismatch_no,
       bool_and(in_weekly = in_fifth) OVER () AS calendars_equal
FROM dates
