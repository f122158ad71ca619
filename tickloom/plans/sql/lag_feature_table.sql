-- Scaled 5-day US sequences as one column per channel and lag.
WITH lag_anchors AS (
  SELECT *, stock_id AS series, 5 AS ws, if(len(ends) > 0, 9, NULL) AS taken FROM us_days
), steps AS (
  SELECT *, day AS step FROM {{window_rule: lag_anchors}} WHERE reason IS NULL
)
SELECT freq, stock_id, date, period_ret,
       round(max(open) FILTER (step = 4), 9) AS open_lag1,
       round(max(open) FILTER (step = 3), 9) AS open_lag2,
       round(max(open) FILTER (step = 2), 9) AS open_lag3,
       round(max(open) FILTER (step = 1), 9) AS open_lag4,
       round(max(open) FILTER (step = 0), 9) AS open_lag5,
       round(max(high) FILTER (step = 4), 9) AS high_lag1,
       round(max(high) FILTER (step = 3), 9) AS high_lag2,
       round(max(high) FILTER (step = 2), 9) AS high_lag3,
       round(max(high) FILTER (step = 1), 9) AS high_lag4,
       round(max(high) FILTER (step = 0), 9) AS high_lag5,
       round(max(low) FILTER (step = 4), 9) AS low_lag1,
       round(max(low) FILTER (step = 3), 9) AS low_lag2,
       round(max(low) FILTER (step = 2), 9) AS low_lag3,
       round(max(low) FILTER (step = 1), 9) AS low_lag4,
       round(max(low) FILTER (step = 0), 9) AS low_lag5,
       round(max(close) FILTER (step = 4), 9) AS close_lag1,
       round(max(close) FILTER (step = 3), 9) AS close_lag2,
       round(max(close) FILTER (step = 2), 9) AS close_lag3,
       round(max(close) FILTER (step = 1), 9) AS close_lag4,
       round(max(ma) FILTER (step = 4), 9) AS ma_lag1,
       round(max(ma) FILTER (step = 3), 9) AS ma_lag2,
       round(max(ma) FILTER (step = 2), 9) AS ma_lag3,
       round(max(ma) FILTER (step = 1), 9) AS ma_lag4,
       round(max(ma) FILTER (step = 0), 9) AS ma_lag5,
       round(max(vol) FILTER (step = 4), 9) AS vol_lag1,
       round(max(vol) FILTER (step = 3), 9) AS vol_lag2,
       round(max(vol) FILTER (step = 2), 9) AS vol_lag3,
       round(max(vol) FILTER (step = 1), 9) AS vol_lag4,
       round(max(vol) FILTER (step = 0), 9) AS vol_lag5
FROM {{minmax_rule: steps}} JOIN (SELECT freq, stock_id, date, period_ret FROM us_period_ends) USING (stock_id, date)
WHERE period_ret IS NOT NULL GROUP BY ALL
