SELECT community, week_index, week_start, accident_count FROM {{panel}} WHERE accident_count > 0
