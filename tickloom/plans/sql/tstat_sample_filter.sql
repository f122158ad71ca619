-- The samples above their year's lowest quarter of moves.
SELECT *, quantile_cont(score, 0.25) OVER (PARTITION BY year(date)) AS threshold FROM scored_moves
QUALIFY score > threshold
