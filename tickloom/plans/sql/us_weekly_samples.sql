-- The panel rows that have a weekly 5-day chart.
SELECT * FROM us_period_ends
SEMI JOIN (SELECT stock_id, date FROM us_five_day_heights WHERE reason IS NULL) USING (stock_id, date)
WHERE freq = 'week'
