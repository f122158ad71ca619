-- The line through transfer gain and market size.
SELECT pw, weighting, count(size) AS countries,
       if(count(DISTINCT size) > 1, regr_slope(gain, size), NULL) AS slope,
       if(count(DISTINCT size) > 1, regr_intercept(gain, size), NULL) AS intercept
FROM (
  SELECT *, if(gain IS NULL OR country IN ('global', 'Average', 'Average excluding global'), NULL, stock_count) AS size
  FROM transfer_sharpe_table
) GROUP BY ALL
