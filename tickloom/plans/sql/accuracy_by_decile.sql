-- Hit rates and returns by decile.
SELECT model_id, bucket, count(*) AS samples, avg(up_prob) AS mean_up_prob, avg(next_ret) AS mean_ret,
       avg((next_ret > 0)::INT) AS true_up, avg(((up_prob > 0.5) = (next_ret > 0))::INT) AS accuracy
FROM decile_holdings GROUP BY ALL
