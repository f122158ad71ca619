-- Validation losses per member and epoch.
SELECT model_id, member_no, epoch_no, count(*) AS samples, avg(if(label = 1, loss_if_up, loss_if_down)) AS cross_entropy,
       cross_entropy / 2 AS kl_divergence, avg(greatest(0, 1 - (2 * label - 1) * margin)) / 2 AS hinge,
       avg(loss_if_up) AS loss_all_up, avg(loss_if_down) AS loss_all_down
FROM logged_outputs WHERE epoch_no IS NOT NULL GROUP BY model_id, member_no, epoch_no
