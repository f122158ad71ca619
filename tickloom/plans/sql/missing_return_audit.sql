-- Nulls and zeros in every return column.
SELECT market, column_name, count(*) AS row_count, count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (value = 0) AS zero_count
FROM both_panels UNPIVOT INCLUDE NULLS (value FOR column_name IN (
  ret, ret_5d, ret_20d, ret_60d, ret_65d, ret_180d, ret_250d, ret_260d, ret_week, ret_month, ret_quarter))
GROUP BY ALL
