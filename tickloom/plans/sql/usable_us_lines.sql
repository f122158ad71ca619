-- US vendor lines with a key and a usable return, cleaned; repeats remain.
WITH typed AS (
  SELECT line_no, permno, trade_date,
         CASE WHEN regexp_full_match(ret, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              THEN TRY_CAST(ret AS DOUBLE) END AS ret,
         if(isfinite(COLUMNS(* EXCLUDE (line_no, permno, trade_date, ret))),
            COLUMNS(* EXCLUDE (line_no, permno, trade_date, ret)), NULL)
  FROM us_daily
)
SELECT permno AS stock_id, trade_date AS date,
       nullif(abs(openprc), 0) AS open, nullif(abs(askhi), 0) AS high,
       nullif(abs(bidlo), 0) AS low, nullif(abs(prc), 0) AS close,
       if(vol IN (0, -99), NULL, abs(vol)) AS vol, abs(shrout) AS shares, ret, exchcd AS exchange, line_no
FROM typed
WHERE permno IS NOT NULL AND trade_date IS NOT NULL AND isfinite(ret) AND ret >= -1
