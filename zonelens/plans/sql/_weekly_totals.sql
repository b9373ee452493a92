SELECT w.week_index, w.week_start, CAST(coalesce(s.n, 0) AS BIGINT) AS accident_count
FROM {{weeks}} w LEFT JOIN (SELECT week_index, sum(accident_count) AS n FROM {{panel}} GROUP BY week_index) s
ON s.week_index = w.week_index
