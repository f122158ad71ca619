-- Rows and stocks per year before and after cleaning.
WITH staged AS (
  SELECT market, 'raw' AS stage, stock_id, date FROM raw_keys
  UNION ALL SELECT market, 'clean', stock_id, date FROM both_panels
)
SELECT market, stage, year(date)::VARCHAR AS period, count(*) AS row_count, count(DISTINCT stock_id) AS stocks
FROM staged WHERE date IS NOT NULL GROUP BY ALL
UNION ALL
SELECT market, stage, 'all', count(staged.market), count(DISTINCT stock_id)
FROM (VALUES ('US', 'raw'), ('US', 'clean'), ('CN', 'raw'), ('CN', 'clean')) always (market, stage)
LEFT JOIN staged USING (market, stage) GROUP BY market, stage
