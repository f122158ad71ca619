-- US prices in terms of each stock's last close.
WITH restated AS (
  SELECT *, first(close) OVER backwards AS last_close,
         last_close / nullif(coalesce(
           product(1 + ret) OVER (backwards ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1), 0) AS adj_close
  FROM us_bars WINDOW backwards AS (PARTITION BY stock_id ORDER BY date DESC)
)
SELECT stock_id, date, open * adj_close / close AS adj_open, high * adj_close / close AS adj_high,
       low * adj_close / close AS adj_low, adj_close
FROM restated WHERE last_close IS NOT NULL
