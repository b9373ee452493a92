SELECT community, week_index, accident_count, CAST(sum(accident_count) OVER (PARTITION BY week_index) AS BIGINT) AS week_total,
       accident_count / nullif(sum(accident_count) OVER (PARTITION BY week_index), 0) AS share
FROM {{panel}}
