SELECT community, week_index, accident_count,
       lag(accident_count) OVER w AS previous_count,
       accident_count - lag(accident_count) OVER w AS change,
       (accident_count - lag(accident_count) OVER w) / nullif(lag(accident_count) OVER w, 0) AS pct_change
FROM {{panel}} WINDOW w AS (PARTITION BY community ORDER BY week_index)
