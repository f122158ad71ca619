-- The backtest of the stored signals when trading zero to five days late.
WITH runs AS (
  SELECT freq, stock_id, date, lead(row_no, 1) OVER later AS entered, lead(row_no, 2) OVER later AS exited
  FROM us_period_ends WINDOW later AS (PARTITION BY stock_id, freq ORDER BY date)
), held AS (
  SELECT *, unnest(range(entered + delay + 1, exited + delay + 1)) AS row_no
  FROM (SELECT *, unnest(range(6)) AS delay FROM runs
        WHERE exited + 5 <= (SELECT max(row_no) FROM us_days WHERE us_days.stock_id = runs.stock_id))
), paid AS (
  SELECT freq, stock_id, held.date, delay, product(1 + ret) - 1 AS late_ret
  FROM held JOIN us_days USING (stock_id, row_no) GROUP BY ALL
), late AS (
  SELECT {model_id: model_id, delay: delay} AS strategy, freq, stock_id, date, up_prob, market_cap, 0 AS fee,
         if(abs(late_ret) <= 1e-10, 0, late_ret) AS next_ret
  FROM signal_returns JOIN paid USING (freq, stock_id, date)
)
SELECT unnest(strategy), * EXCLUDE (strategy) FROM {{backtest_rule: late}}
