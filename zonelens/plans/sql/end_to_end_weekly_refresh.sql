SELECT * FROM {{weekly_totals}}
