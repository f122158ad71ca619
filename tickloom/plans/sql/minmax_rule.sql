-- Sequences scaled to run from 0 to 1.
WITH extremes AS (
  SELECT *, min(least(open, high, low, close, ma)) OVER anchor AS lo,
         max(greatest(open, high, low, close, ma)) OVER anchor AS hi,
         min(vol) OVER anchor AS least_vol, max(vol) OVER anchor AS most_vol
  FROM given WINDOW anchor AS (PARTITION BY stock_id, date)
)
SELECT stock_id, date, step, if(hi - lo >= 1e-9, (COLUMNS('^(open|high|low|close|ma)$') - lo) / (hi - lo), NULL),
       if(most_vol - least_vol >= 1e-9, (vol - least_vol) / (most_vol - least_vol), NULL) AS vol
FROM extremes
