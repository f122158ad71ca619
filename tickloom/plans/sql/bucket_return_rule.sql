-- Returns of each decile and of top minus bottom, after the fees in the input.
WITH weighted AS (
  SELECT *, unnest(['ew', 'vw']) AS weighting, unnest([ew_weight, vw_weight]) AS weight FROM {{holding_rule: given}}
), slots AS (
  SELECT *, unnest(range(10)) AS bucket
  FROM (SELECT DISTINCT strategy, freq, date, unnest(['ew', 'vw']) AS weighting FROM given)
), deciles AS (
  SELECT strategy, freq, date, weighting, bucket, count(weight) AS stocks,
         coalesce(sum(weight * (next_ret + 2 * fee * CASE bucket WHEN 9 THEN -1 WHEN 0 THEN 1 ELSE 0 END)), 0) AS ret
  FROM slots LEFT JOIN weighted USING (strategy, freq, date, weighting, bucket) GROUP BY ALL
)
SELECT * REPLACE (bucket::VARCHAR AS bucket) FROM deciles
UNION ALL
SELECT strategy, freq, date, weighting, 'H-L', sum(stocks)::BIGINT, sum(if(bucket = 9, ret, -ret))
FROM deciles WHERE bucket IN (0, 9) GROUP BY ALL
