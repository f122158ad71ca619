-- Archived images paired with their labels.
WITH pairs AS (
  SELECT market, shard, unnest(label_rows) AS label, unnest(range(len(label_rows))) AS position,
         unnest([images[480 * i + 1 : 480 * i + 480] FOR i IN range(len(label_rows))]) AS image
  FROM chart_archive WHERE octet_length(images) = 480 * len(label_rows)
)
SELECT market, label.stock_id, label.ending_date AS date, shard, position,
       len([i FOR i IN range(1, 481) IF image[i:i] <> '\x00'::BLOB]) AS lit_count, md5(image) AS image_md5,
       if(isfinite(label.market_cap), abs(label.market_cap), NULL) AS market_cap,
       if(isfinite(label.ewma_var), label.ewma_var, NULL) AS ewma_var,
       if(isfinite(label.next_ret), label.next_ret, NULL) AS next_ret
FROM pairs WHERE label.stock_id IS NOT NULL AND label.ending_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market, label.stock_id, label.ending_date ORDER BY shard, position) = 1
