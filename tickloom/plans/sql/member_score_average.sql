-- The mean forecast of the logged members.
SELECT model_id, stock_id, ending_date AS date, count(*) AS members, avg(exp(-loss_if_up)) AS up_prob,
       first(if(isfinite(ret_val), ret_val, 0) ORDER BY line_no) AS ret_val,
       first(if(isfinite(market_cap), market_cap, 0) ORDER BY line_no) AS market_cap
FROM logged_outputs WHERE epoch_no IS NULL GROUP BY ALL
