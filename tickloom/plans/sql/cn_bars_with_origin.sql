-- Adjusted Chinese bars, with the line that each came from.
WITH typed AS (
  SELECT *, adjprcwd / nullif(clsprc, 0) AS ratio,
         CASE WHEN regexp_full_match(dretwd, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(dretwd AS DOUBLE) END AS ret
  FROM cn_first_lines
)
SELECT stkcd AS stock_id, date,
       nullif(abs(opnprc * ratio), 0) AS open, nullif(abs(hiprc * ratio), 0) AS high,
       nullif(abs(loprc * ratio), 0) AS low, nullif(abs(adjprcwd), 0) AS close,
       if(dnshrtrd IN (0, -99), NULL, abs(dnshrtrd)) AS vol,
       abs(dsmvosd / nullif(adjprcwd, 0) / nullif(ratio, 0)) AS shares, ret, markettype AS exchange, shard, line_no
FROM typed
WHERE stkcd IS NOT NULL AND date IS NOT NULL AND isfinite(ret) AND ret >= -1
