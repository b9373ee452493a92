WITH f AS (
  SELECT feature_pos, properties['CNAME_E'] AS name, try_cast({{trimmed(properties['Area Sq Km'])}} AS DOUBLE) AS area,
         geometry.type AS geometry_type, geometry IS NOT NULL AS has_geometry,
         json_transform(CASE WHEN geometry.type = 'Polygon' THEN '[' || geometry.coordinates || ']'
                             WHEN geometry.type = 'MultiPolygon' THEN geometry.coordinates END, '[[[["DOUBLE"]]]]') AS parts
  FROM zone_features),
v AS (SELECT feature_pos, min(c[1]) AS min_lon, min(c[2]) AS min_lat, max(c[1]) AS max_lon, max(c[2]) AS max_lat
      FROM (SELECT feature_pos, unnest(flatten(flatten(parts))) AS c FROM f WHERE parts IS NOT NULL) GROUP BY feature_pos)
SELECT f.feature_pos, f.name, f.area, f.geometry_type, CAST(len(f.parts) AS INTEGER) AS parts,
       CAST(len(flatten(f.parts)) AS INTEGER) AS rings, CAST(len(flatten(flatten(f.parts))) AS INTEGER) AS vertices,
       v.min_lon, v.min_lat, v.max_lon, v.max_lat,
       f.has_geometry AND coalesce({{trimmed(f.name)}} <> '', false) AS valid
FROM f LEFT JOIN v ON v.feature_pos = f.feature_pos
