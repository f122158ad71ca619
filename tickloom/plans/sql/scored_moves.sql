-- The size of each weekly sample's next move in units of its volatility.
SELECT stock_id, date, round(abs(period_ret) / sqrt(ewma_var), 10) AS score
FROM us_weekly_samples WHERE period_ret IS NOT NULL AND ewma_var > 0
