WITH c AS (
  SELECT feature_pos, unnest(flatten(flatten(json_transform(
           CASE WHEN geometry.type = 'Polygon' THEN '[' || geometry.coordinates || ']'
                WHEN geometry.type = 'MultiPolygon' THEN geometry.coordinates END, '[[[["DOUBLE"]]]]')))) AS v
  FROM zone_features WHERE geometry IS NOT NULL)
SELECT feature_pos, 6378137 * radians(min(v[1])) AS min_x, 6378137 * ln(tan(pi() / 4 + radians(min(v[2])) / 2)) AS min_y,
       6378137 * radians(max(v[1])) AS max_x, 6378137 * ln(tan(pi() / 4 + radians(max(v[2])) / 2)) AS max_y
FROM c GROUP BY feature_pos
