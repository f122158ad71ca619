-- Characteristics as ranks between -1 and 1.
WITH ranked AS (
  SELECT *, if(value IS NULL, NULL, (rank() OVER section + count(*) OVER section) / 2) AS r
  FROM research_values WINDOW section AS (PARTITION BY date, name ORDER BY value NULLS LAST)
), scaled AS (
  SELECT stock_id, date, name,
         coalesce(2 * (r - min(r) OVER section) / nullif(max(r) OVER section - min(r) OVER section, 0) - 1, 0) AS score
  FROM ranked WINDOW section AS (PARTITION BY date, name)
)
SELECT * FROM scaled PIVOT (max(score) FOR name IN (
  mom, st_reversal, lag_weekly_ret, trend, beta, volatility, high_52w, bid_ask, dollar_volume, zero_trade,
  price_delay, firm_size, illiquidity))
