-- Each US stock-day's first usable line.
SELECT * EXCLUDE (line_no) FROM usable_us_lines
QUALIFY row_number() OVER (PARTITION BY stock_id, date ORDER BY line_no) = 1
