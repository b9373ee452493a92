WITH t AS (SELECT community, CAST(sum(accident_count) AS BIGINT) AS total FROM {{panel}} GROUP BY community)
SELECT f.feature_pos, t.community, t.total, f.geometry.type AS geometry_type, f.geometry.coordinates AS coordinates
FROM t JOIN zone_features f ON f.properties['CNAME_E'] = t.community WHERE f.geometry IS NOT NULL
