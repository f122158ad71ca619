-- The first line of each Chinese stock code and date.
SELECT * FROM cn_lines
QUALIFY row_number() OVER (PARTITION BY stkcd, date ORDER BY shard, line_no) = 1
