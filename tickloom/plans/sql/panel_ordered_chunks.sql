-- The US bars in 100 equal chunks by date and stock.
SELECT position, if(position < 100 * size, position // greatest(size, 1), NULL) AS chunk, stock_id, date, close, ret
FROM (SELECT *, row_number() OVER (ORDER BY date, stock_id) - 1 AS position, count(*) OVER () // 100 AS size FROM us_bars)
