WITH t AS (SELECT community, count(*) AS incident_count FROM {{zoned_incidents}} GROUP BY community)
SELECT t.community, t.incident_count, a.area, CASE WHEN a.area <> 0 THEN t.incident_count / a.area END AS per_km2
FROM t LEFT JOIN {{area_lookup}} a ON a.name = upper({{trimmed(t.community)}}) WHERE t.community <> 'Unspecified'
