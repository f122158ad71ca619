-- The last reported day of each Chinese week, month and quarter.
SELECT freq, max(date) AS date
FROM (SELECT DISTINCT date, unnest(['week', 'month', 'quarter']) AS freq FROM cn_lines WHERE date IS NOT NULL)
GROUP BY freq, date_trunc(freq, date)
