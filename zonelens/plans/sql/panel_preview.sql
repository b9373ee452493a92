SELECT CAST(row_number() OVER (ORDER BY community, week_index) AS INTEGER) AS position, community, week_index, week_start, accident_count
FROM {{panel}} ORDER BY community, week_index LIMIT 10
