SELECT name, count(*) AS features, list_sort(list(feature_pos)) AS feature_positions, count(DISTINCT area_text) AS distinct_areas
FROM (SELECT feature_pos, upper({{trimmed(properties['CNAME_E'])}}) AS name, properties['Area Sq Km'] AS area_text FROM zone_features)
WHERE name IS NOT NULL AND name <> '' GROUP BY name HAVING count(*) >= 2
