-- Both panels, by market.
SELECT 'US' AS market, * FROM us_panel UNION ALL SELECT 'CN', * FROM cn_panel
