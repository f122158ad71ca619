-- The panel of the numbered bars in a table, every return compounded by plain multiplication.
WITH numbered AS (
  SELECT stock_id, row_no, ret, freq, list_contains(ends, freq) AS closes,
         max(if(list_contains(ends, freq), row_no, NULL)) OVER (
           PARTITION BY stock_id, freq ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opened
  FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS freq FROM given)
), spans AS (
  SELECT stock_id, opened AS row_no, freq, product(1 + ret) - 1 AS total FROM numbered
  GROUP BY ALL HAVING bool_or(closes)
), periods AS (
  SELECT stock_id, row_no, max(total) FILTER (freq = 'week') AS ret_week,
         max(total) FILTER (freq = 'month') AS ret_month, max(total) FILTER (freq = 'quarter') AS ret_quarter
  FROM spans GROUP BY ALL
), unrounded AS (
  SELECT d.*, close * shares AS market_cap, ln(nullif(1 + ret, 0)) AS log_ret,
         if(min(ret) OVER history > -1, sum(ln(nullif(1 + ret, 0))) OVER history, NULL) AS cum_log_ret,
         sum(ret * ret * pow(0.95, -row_no)) OVER earlier / sum(pow(0.95, -row_no)) OVER earlier AS ewma_var,
         if(lead(ret, 5) OVER history IS NULL, NULL,
            product(1 + ret) OVER (history ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) - 1) AS ret_5d,
         if(lead(ret, 20) OVER history IS NULL, NULL,
            product(1 + ret) OVER (history ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING) - 1) AS ret_20d,
         if(lead(ret, 60) OVER history IS NULL, NULL,
            product(1 + ret) OVER (history ROWS BETWEEN 1 FOLLOWING AND 60 FOLLOWING) - 1) AS ret_60d,
         if(lead(ret, 65) OVER history IS NULL, NULL,
            product(1 + ret) OVER (history ROWS BETWEEN 1 FOLLOWING AND 65 FOLLOWING) - 1) AS ret_65d,
         if(lead(ret, 180) OVER history IS NULL, NULL,
            product(1 + ret) OVER (history ROWS BETWEEN 1 FOLLOWING AND 180 FOLLOWING) - 1) AS ret_180d,
         if(lead(ret, 250) OVER history IS NULL, NULL,
            product(1 + ret) OVER (history ROWS BETWEEN 1 FOLLOWING AND 250 FOLLOWING) - 1) AS ret_250d,
         if(lead(ret, 260) OVER history IS NULL, NULL,
            product(1 + ret) OVER (history ROWS BETWEEN 1 FOLLOWING AND 260 FOLLOWING) - 1) AS ret_260d,
         ret_week, ret_month, ret_quarter,
         if(lead(ret, 20) OVER history IS NULL, NULL,
            1 / nullif(product(1 + ret) OVER (history ROWS BETWEEN 7 FOLLOWING AND 20 FOLLOWING), 0) - 1) AS ret_6_20d,
         if(lead(ret, 60) OVER history IS NULL, NULL,
            1 / nullif(product(1 + ret) OVER (history ROWS BETWEEN 7 FOLLOWING AND 60 FOLLOWING), 0) - 1) AS ret_6_60d
  FROM given d LEFT JOIN periods USING (stock_id, row_no)
  WINDOW history AS (PARTITION BY stock_id ORDER BY row_no),
         earlier AS (PARTITION BY stock_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT stock_id, date, open, high, low, close, vol, shares, ret, exchange, market_cap, log_ret, cum_log_ret, ewma_var,
       if(abs(COLUMNS('^ret_')) <= 1e-10, 0, COLUMNS('^ret_')), row_no, ends
FROM unrounded
