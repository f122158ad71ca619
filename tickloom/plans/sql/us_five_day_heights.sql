-- The pixel heights of the 5-day US windows at all period ends.
WITH look AS (SELECT 5 AS ws, ['week', 'month', 'quarter'] AS freqs)
SELECT * FROM {{us_height_rule: look}}
