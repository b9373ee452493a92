SELECT CAST(row_number() OVER (ORDER BY accident_count DESC, week_index) AS INTEGER) AS rank, week_index, week_start, accident_count
FROM {{weekly_totals}} ORDER BY accident_count DESC, week_index LIMIT 5
