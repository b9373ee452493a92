SELECT * FROM {{current_reports}}
