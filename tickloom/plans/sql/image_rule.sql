-- Count and digest of the images whose lit pixels (x, y), counted from the bottom left, are in the input.
WITH lit AS (
  SELECT DISTINCT series, ws, stock_id, date, 3 * ws * (price_rows + volume_rows + 1) AS size,
         (price_rows + volume_rows - y) * 3 * ws + x AS place
  FROM given
), gaps AS (
  SELECT *, place - coalesce(lag(place) OVER (PARTITION BY series, ws, date ORDER BY place), -1) - 1 AS dark FROM lit
)
SELECT series, ws, stock_id, date, count(place) AS lit_count,
       md5(unhex(coalesce(string_agg(repeat('00', dark) || 'FF', '' ORDER BY place), '')
                 || repeat('00', size - 1 - coalesce(max(place), -1)))) AS image_md5
FROM gaps GROUP BY series, ws, stock_id, date, size
