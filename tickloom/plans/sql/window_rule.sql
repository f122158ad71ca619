-- Rebased windows. The input has bars by series and row_no, the look-back ws, and on anchors the number of
-- rows to take. A rejected anchor has one row, with its reason.
WITH taken_rows AS (
  SELECT a.series, a.ws, a.stock_id, a.date, a.taken, b.row_no - a.row_no + a.ws - 1 AS day,
         b.open, b.high, b.low, b.close, b.vol, if(b.row_no = a.row_no - a.taken + 1, 1, 1 + b.ret) AS factor
  FROM (SELECT *, unnest(range(row_no - taken + 1, row_no + 1)) AS wanted FROM given WHERE taken IS NOT NULL) a
  JOIN given b ON b.series = a.series AND b.ws = a.ws AND b.row_no = a.wanted
), levels AS (
  SELECT *, product(factor) OVER anchor AS level, first(close) OVER anchor AS first_close
  FROM taken_rows WINDOW anchor AS (PARTITION BY series, ws, date ORDER BY day)
), judged AS (
  SELECT *, max(level) FILTER (day = 0) OVER anchor AS base, level / nullif(base, 0) AS rebased,
         CASE WHEN count(*) OVER anchor < taken THEN 1 WHEN first_close IS NULL THEN 2 WHEN base = 0 THEN 3 END AS reason
  FROM levels WINDOW anchor AS (PARTITION BY series, ws, date)
)
SELECT series, ws, stock_id, date, reason, day,
       open * rebased / close AS open, high * rebased / close AS high, low * rebased / close AS low, rebased AS close,
       if(taken > ws, avg(rebased) OVER (anchor ROWS ws - 1 PRECEDING), NULL) AS ma,
       lag(rebased) OVER anchor AS prev_close, vol
FROM judged WINDOW anchor AS (PARTITION BY series, ws, date ORDER BY day)
QUALIFY day >= if(reason IS NULL, 0, ws - 1)
