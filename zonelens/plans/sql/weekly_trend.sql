SELECT week_start, CAST(sum(accident_count) AS BIGINT) AS accident_count FROM {{panel}} GROUP BY week_start HAVING sum(accident_count) > 0
