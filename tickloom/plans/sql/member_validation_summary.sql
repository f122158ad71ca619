-- Each member's metrics at the epoch that early stopping keeps, with their means.
WITH running AS (
  SELECT *, arg_min(epoch_no, (round(cross_entropy, 13), epoch_no))
              OVER (PARTITION BY model_id, member_no ORDER BY epoch_no) AS best
  FROM validation_losses
), kept AS (
  SELECT model_id, member_no,
         coalesce(arg_min(best, epoch_no) FILTER (epoch_no >= best + 2), arg_max(best, epoch_no)) AS epoch_no
  FROM running GROUP BY model_id, member_no
), members AS (
  SELECT model_id, member_no::VARCHAR AS member, epoch_no::DOUBLE AS best_epoch, count(*)::DOUBLE AS samples,
         avg(label) AS up_share, avg(if(label = 1, loss_if_up, loss_if_down)) AS loss,
         avg((called = label)::INT) AS accuracy, 2 * avg(called) - 1 AS diff,
         if(min(called) < max(called) AND min(label) < max(label), corr(called, label), NULL) AS mcc
  FROM (SELECT *, (margin > 0)::INT AS called FROM logged_outputs) JOIN kept USING (model_id, member_no, epoch_no)
  GROUP BY ALL
)
SELECT * FROM members
UNION ALL SELECT model_id, 'Mean', avg(COLUMNS(* EXCLUDE (model_id, member))) FROM members GROUP BY 1
