WITH z AS (SELECT *, {{flex(acci_time)}} AS t FROM {{zoned_incidents}}),
w AS (SELECT *, CAST(floor(datediff('day', DATE '2023-03-09', CAST(t AS DATE)) / 7.0) AS INTEGER) + 1 AS wi FROM z)
SELECT count(*) AS rows_read, count(*) FILTER (WHERE t IS NULL) AS unparsed_times, CAST(81 AS INTEGER) AS planned_weeks,
       count(*) FILTER (WHERE wi BETWEEN 1 AND 81) AS rows_in_range,
       CAST(count(DISTINCT community) FILTER (WHERE wi BETWEEN 1 AND 81) * 81 AS BIGINT) AS panel_rows,
       count(acci_id) FILTER (WHERE wi BETWEEN 1 AND 81) AS panel_total
FROM w
