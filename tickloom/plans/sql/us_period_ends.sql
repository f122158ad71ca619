-- One US panel row for each period that it closes.
SELECT * FROM (
  SELECT *, unnest(['week', 'month', 'quarter']) AS freq, unnest([ret_week, ret_month, ret_quarter]) AS period_ret
  FROM us_panel
) WHERE list_contains(ends, freq)
