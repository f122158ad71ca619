-- Each stock's first and last date, and whether it is still listed.
SELECT *, count(*) OVER (PARTITION BY market, status) AS status_count FROM (
  SELECT market, stock_id, min(date) AS first_date, max(date) AS last_date,
         if(max(max(date)) OVER (PARTITION BY market) - max(date) > 180, 'delisted', 'active') AS status
  FROM raw_keys WHERE stock_id IS NOT NULL AND date IS NOT NULL GROUP BY market, stock_id
)
