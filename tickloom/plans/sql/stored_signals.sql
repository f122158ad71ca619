-- Wide prediction lines as a long signal table.
WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN try_strptime(date_text, '%d/%m/%Y')::DATE END AS date
  FROM predictions WHERE stock_id IS NOT NULL AND freq IN ('week', 'month', 'quarter')
), earliest AS (
  SELECT * FROM dated WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY freq, stock_id, date ORDER BY line_no) = 1
)
SELECT 'I' || days || 'R' || CASE freq WHEN 'week' THEN 5 WHEN 'month' THEN 20 ELSE 60 END AS model_id,
       freq, stock_id, date, up_prob, if(isfinite(market_cap), market_cap, NULL) AS market_cap,
       if(isfinite(transaction_fee), transaction_fee, NULL) AS transaction_fee
FROM (SELECT *, unnest([5, 20, 60]) AS days, unnest([cnn5d, cnn20d, cnn60d]) AS up_prob FROM earliest)
WHERE isfinite(up_prob)
