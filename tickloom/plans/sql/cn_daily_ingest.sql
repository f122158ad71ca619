-- Clean Chinese bars.
SELECT * EXCLUDE (shard, line_no) FROM cn_bars_with_origin
