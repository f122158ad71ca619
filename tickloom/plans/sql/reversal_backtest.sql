-- The backtest of five-day reversal in both markets.
WITH recent AS (
  SELECT market, stock_id, date,
         round(1 - product(1 + ret) OVER (PARTITION BY market, stock_id ORDER BY date ROWS 4 PRECEDING), 10) AS up_prob
  FROM both_panels QUALIFY row_no >= 5
), losers AS (
  SELECT *, {market: market, freq: freq} AS strategy, 0 AS fee
  FROM period_return_tables JOIN recent USING (market, stock_id, date)
  WHERE next_ret IS NOT NULL AND market_cap IS NOT NULL
)
SELECT unnest(strategy), * EXCLUDE (strategy) FROM {{backtest_rule: losers}}
