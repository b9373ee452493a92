SELECT name, arg_max(area, feature_pos) AS area, max(feature_pos) AS feature_pos, count(*) AS features
FROM (SELECT feature_pos, upper({{trimmed(properties['CNAME_E'])}}) AS name,
             try_cast({{trimmed(properties['Area Sq Km'])}} AS DOUBLE) AS area FROM zone_features)
WHERE name IS NOT NULL AND name <> '' AND area IS NOT NULL
GROUP BY name
