-- Chinese bars, numbered per stock, with the frequencies whose period they close.
SELECT b.*, row_number() OVER (PARTITION BY stock_id ORDER BY date) AS row_no, coalesce(c.ends, []) AS ends
FROM cn_daily_ingest b
LEFT JOIN (SELECT date, list(freq) AS ends FROM cn_period_calendar GROUP BY 1) c USING (date)
