-- Market, stock and date of every raw vendor line.
SELECT 'US' AS market, permno AS stock_id, trade_date AS date FROM us_daily UNION ALL SELECT 'CN', stkcd, date FROM cn_lines
