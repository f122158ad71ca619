-- Pixel heights of window rows; prev_close counts towards the scale unless it is null. Flat windows get reason 5.
WITH scales AS (
  SELECT *, CASE ws WHEN 5 THEN 25 WHEN 20 THEN 51 ELSE 76 END AS price_rows,
         CASE ws WHEN 5 THEN 6 WHEN 20 THEN 12 ELSE 19 END AS volume_rows,
         min(least(open, high, low, close, ma, prev_close)) OVER anchor AS lo,
         max(greatest(open, high, low, close, ma, prev_close)) OVER anchor AS hi,
         if(hi - lo >= 1e-9, hi - lo, NULL) AS extent, nullif(max(vol) OVER anchor, 0) AS top
  FROM given WINDOW anchor AS (PARTITION BY series, ws, date)
)
SELECT series, ws, stock_id, date, coalesce(reason, if(extent IS NULL, 5, NULL)) AS reason, day, price_rows, volume_rows,
       round_even(round((COLUMNS('^(open|high|low|close|ma|prev_close)$') - lo) * (price_rows - 1) / extent, 9), 0)::INT
         AS 'y_\1',
       round_even(round(vol * volume_rows / top, 9), 0)::INT AS vol_height
FROM scales
