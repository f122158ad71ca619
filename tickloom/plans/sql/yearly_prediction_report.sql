-- Hit rates by year, with their means.
WITH years AS (
  SELECT model_id, year(date)::VARCHAR AS period, count(*)::DOUBLE AS samples, avg(rose) AS true_up, avg(called) AS pred_up,
         avg(up_prob) AS mean_up_prob, avg((rose = called)::INT) AS accuracy,
         avg(rose) FILTER (called = 1) AS accuracy_up, avg(1 - rose) FILTER (called = 0) AS accuracy_down
  FROM (SELECT *, (next_ret > 0)::INT AS rose, (up_prob > 0.5)::INT AS called FROM signal_returns) GROUP BY ALL
)
SELECT * FROM years
UNION ALL
SELECT model_id, if(period < '2024', 'IS mean', 'OOS mean'), avg(COLUMNS(* EXCLUDE (model_id, period)))
FROM years GROUP BY 1, 2
