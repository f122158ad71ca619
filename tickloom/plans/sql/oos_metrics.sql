-- Out-of-sample metrics of the stored signals.
WITH counts AS (
  SELECT model_id, count(*) AS samples,
         count(*) FILTER (up_prob > 0.5 AND next_ret > 0) AS tp, count(*) FILTER (up_prob <= 0.5 AND next_ret <= 0) AS tn,
         count(*) FILTER (up_prob > 0.5 AND next_ret <= 0) AS fp, count(*) FILTER (up_prob <= 0.5 AND next_ret > 0) AS fn,
         if(min(belief) > 0, avg(-ln(if(belief > 0, belief, NULL))), NULL) AS loss
  FROM (SELECT *, if(next_ret > 0, up_prob, 1 - up_prob) AS belief FROM signal_returns WHERE year(date) >= 2024)
  GROUP BY ALL
), correlations AS (
  SELECT model_id, avg(spearman) AS spearman, avg(pearson) AS pearson
  FROM information_coefficient WHERE year(date) >= 2024 GROUP BY ALL
)
SELECT model_id, samples, tp, tn, fp, fn, (tp + tn) / samples AS accuracy, (tp + fp - tn - fn) / samples AS diff,
       (tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0) AS mcc,
       loss, spearman, pearson
FROM counts JOIN correlations USING (model_id)
