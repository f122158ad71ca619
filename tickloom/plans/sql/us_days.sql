-- US bars, numbered per stock, with the frequencies whose period they close.
SELECT b.*, row_number() OVER (PARTITION BY stock_id ORDER BY date) AS row_no, coalesce(c.ends, []) AS ends
FROM us_bars b
LEFT JOIN (SELECT period_end AS date, list(freq) AS ends FROM us_benchmark GROUP BY 1) c USING (date)
