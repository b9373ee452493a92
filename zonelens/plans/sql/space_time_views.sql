WITH p AS MATERIALIZED (SELECT * FROM {{panel}}),
totals AS (SELECT community, sum(accident_count) AS n FROM p WHERE week_start BETWEEN DATE '2024-03-07' AND DATE '2024-08-29' GROUP BY community)
SELECT 'map' AS view, feature_pos, community, CAST(NULL AS DATE) AS week_start, CAST(n AS BIGINT) AS accident_count,
       geometry.type AS geometry_type, geometry.coordinates AS coordinates
FROM totals JOIN zone_features ON properties['CNAME_E'] = community WHERE geometry IS NOT NULL
UNION ALL
SELECT 'trend', NULL, NULL, week_start, CAST(sum(accident_count) AS BIGINT), NULL, NULL FROM p
WHERE community IN ('DUNE 1', 'CAFÉ ROW', 'Unspecified') GROUP BY week_start HAVING sum(accident_count) > 0
