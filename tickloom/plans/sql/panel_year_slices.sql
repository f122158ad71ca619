-- Each dataset year's rows, and those of the two years before.
SELECT * FROM (SELECT unnest(range(2020, 2026)) AS slice_year, stock_id, date, close, ret, ewma_var, ret_week FROM cn_panel)
WHERE year(date) BETWEEN slice_year - 2 AND slice_year
