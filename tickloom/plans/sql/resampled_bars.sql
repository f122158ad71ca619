-- Month-end histories of 20 and 60 days as five bars, after up to five bars of warm-up.
WITH wanted AS (
  SELECT span, stock_id, date, row_no AS anchor_no, unnest(range(if(row_no >= 2 * span, 2 * span, span))) AS back
  FROM (SELECT *, unnest([20, 60]) AS span FROM us_days WHERE list_contains(ends, 'month')) WHERE row_no >= span
)
SELECT span, w.stock_id, w.date, 4 - back // (span // 5) AS bar,
       first(open ORDER BY row_no) AS open, max(high) AS high, min(low) AS low, last(close ORDER BY row_no) AS close,
       coalesce(sum(vol), 0) AS vol, product(1 + ret ORDER BY row_no) - 1 AS ret
FROM wanted w JOIN us_days d ON d.stock_id = w.stock_id AND d.row_no = anchor_no - back
GROUP BY ALL
