-- The lit pixels (x, y) of the bar charts of pixel heights.
WITH days AS (
  SELECT *, 3 * day + 1 AS centre, volume_rows + 1 AS raised, y_high IS NOT NULL AND y_low IS NOT NULL AS shown,
         lead(y_ma) OVER (PARTITION BY series, ws, date ORDER BY day) - y_ma AS rise,
         greatest(abs(rise), 3) AS major, least(abs(rise), 3) AS minor
  FROM given WHERE reason IS NULL
), points AS (
  SELECT series, ws, stock_id, date, price_rows, volume_rows, unnest(list_concat(
    [[centre, raised + y] FOR y IN range(y_low, y_high + 1)],
    [[centre - 1, if(shown, raised + y_open, NULL)], [centre, if(shown, raised + y_open, NULL)],
     [centre + 1, if(shown, raised + y_close, NULL)]],
    [[centre, y] FOR y IN range(0, if(vol_height = 0, 1, vol_height))],
    [if(abs(rise) > 3,
        [centre + (2 * i * minor + major) // (2 * major), raised + y_ma + sign(rise) * i],
        [centre + i, raised + y_ma + sign(rise) * ((2 * i * minor + major) // (2 * major))])
     FOR i IN range(0, major + 1)]
  )) AS point
  FROM days
)
SELECT *, point[1] AS x, point[2] AS y FROM points
