SELECT community, week_index, CAST(least(week_index, 4) AS INTEGER) AS weeks_in_window,
       avg(accident_count) OVER (PARTITION BY community ORDER BY week_index ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_mean
FROM {{panel}}
