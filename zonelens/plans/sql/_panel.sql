WITH r AS (SELECT * FROM {{counted_rows}}),
zones AS (SELECT DISTINCT community FROM r),
c AS (SELECT community, week_index, count(acci_id) AS n FROM r GROUP BY community, week_index)
SELECT zones.community, w.week_index, w.week_start, CAST(coalesce(c.n, 0) AS BIGINT) AS accident_count
FROM zones CROSS JOIN {{weeks}} w
LEFT JOIN c ON c.community IS NOT DISTINCT FROM zones.community AND c.week_index = w.week_index
