-- Period-end rows with their own return and the following period's.
SELECT *, lead(period_ret) OVER (PARTITION BY market, freq, stock_id ORDER BY date) AS next_ret
FROM (
  SELECT market, unnest(['week', 'month', 'quarter']) AS freq, stock_id, date, market_cap, log_ret,
         ret_5d, ret_20d, ret_60d, ret_6_20d, ret_6_60d, unnest([ret_week, ret_month, ret_quarter]) AS period_ret
  FROM both_panels
)
WHERE period_ret IS NOT NULL
