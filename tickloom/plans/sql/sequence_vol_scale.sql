-- The Chinese sequences in units of daily volatility.
SELECT stock_id, date, step,
       CASE WHEN step = 0 THEN 0
            WHEN step <= 4 THEN COLUMNS('^(open|high|low|close|ma|vol)$') / nullif(earlier_open, 0) - 1
            ELSE COLUMNS('^(open|high|low|close|ma|vol)$') END / nullif(sqrt(ewma_var), 0)
FROM (SELECT *, lag(open) OVER (PARTITION BY stock_id, date ORDER BY step) AS earlier_open FROM sequence_dataset_build)
