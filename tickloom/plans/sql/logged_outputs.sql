-- Logged member outputs with finite logits, each once.
SELECT *, logit_up - logit_down AS margin, if(isfinite(ret_val) AND ret_val > 0, 1, 0) AS label,
       if(margin < -30, -margin + exp(margin), ln(1 + exp(-margin))) AS loss_if_up,
       if(margin > 30, margin + exp(-margin), ln(1 + exp(margin))) AS loss_if_down
FROM member_scores WHERE isfinite(logit_up) AND isfinite(logit_down)
QUALIFY row_number() OVER (PARTITION BY model_id, member_no, epoch_no, stock_id, ending_date ORDER BY line_no) = 1
