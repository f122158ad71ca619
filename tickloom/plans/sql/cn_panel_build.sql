-- The stored Chinese panel.
SELECT * EXCLUDE (ret_6_20d, ret_6_60d, row_no, ends) FROM cn_panel
