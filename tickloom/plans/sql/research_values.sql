-- The monthly research table with one row per stock, date and column.
SELECT stock_id, month_end AS date, name, if(isfinite(raw), raw, NULL) AS value
FROM (SELECT * FROM stock_chars QUALIFY row_number() OVER (PARTITION BY stock_id, month_end ORDER BY line_no) = 1)
UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS(* EXCLUDE (line_no, stock_id, month_end))))
