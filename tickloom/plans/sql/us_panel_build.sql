-- The stored US panel.
SELECT * EXCLUDE (ret_6_20d, ret_6_60d, row_no, ends) FROM us_panel
