-- Stored signals with the return that they are paid.
SELECT model_id, freq, stock_id, date, up_prob, next_ret, r.market_cap, transaction_fee
FROM stored_signals JOIN period_return_tables r USING (freq, stock_id, date)
WHERE market = 'US' AND next_ret IS NOT NULL AND r.market_cap IS NOT NULL
