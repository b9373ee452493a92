WITH t AS (SELECT community, count(*) AS n FROM {{zoned_incidents}} GROUP BY community),
f AS (SELECT DISTINCT properties['CNAME_E'] AS n FROM zone_features WHERE geometry IS NOT NULL AND properties['CNAME_E'] IS NOT NULL)
SELECT l.community, l.community IN (SELECT n FROM f) AS has_polygon, CAST(coalesce(t.n, 0) AS BIGINT) AS incident_count
FROM zone_list l LEFT JOIN t ON t.community = l.community
