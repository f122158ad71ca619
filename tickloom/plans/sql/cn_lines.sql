-- Chinese vendor lines with a typed date and finite numbers; repeats remain.
WITH typed AS (
  SELECT shard, line_no, stkcd, nullif(trim(dretwd, ' '), '') AS dretwd,
         CASE WHEN regexp_full_match(trddt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trddt AS DATE) END AS date,
         if(isfinite(COLUMNS(* EXCLUDE (shard, line_no, stkcd, trddt, dretwd))),
            COLUMNS(* EXCLUDE (shard, line_no, stkcd, trddt, dretwd)), NULL)
  FROM cn_daily
)
SELECT shard, line_no, stkcd, date, opnprc, hiprc, loprc, clsprc, dnshrtrd, dnvaltrd, dretwd, dsmvosd,
       markettype, adjprcwd
FROM typed
