WITH numbered_reports AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM incident_reports),
inside AS (SELECT DISTINCT rid FROM {{point_tests}} WHERE NOT on_edge AND crossings % 2 = 1),
q AS (SELECT rid, acci_id, acci_x, acci_y FROM numbered_reports
      WHERE acci_x IS NOT NULL AND acci_y IS NOT NULL AND rid NOT IN (SELECT rid FROM inside)),
feats AS (
  SELECT feature_pos, properties['CNAME_E'] AS name,
         json_transform(CASE WHEN geometry.type = 'Polygon' THEN '[' || geometry.coordinates || ']'
                             WHEN geometry.type = 'MultiPolygon' THEN geometry.coordinates END, '[[[["DOUBLE"]]]]') AS parts
  FROM zone_features WHERE geometry IS NOT NULL),
rings AS (SELECT feature_pos, name, unnest(parts, recursive := false) AS part FROM feats),
ring AS (SELECT feature_pos, name, unnest(part) AS r FROM rings),
edges AS (SELECT feature_pos, name, r[vi][1] AS x1, r[vi][2] AS y1, r[(vi % len(r)) + 1][1] AS x2, r[(vi % len(r)) + 1][2] AS y2
          FROM ring, range(1, len(r) + 1) t(vi)),
e2 AS (SELECT *, power(x2 - x1, 2) + power(y2 - y1, 2) AS len2 FROM edges),
pe AS (
  SELECT q.rid, e.feature_pos, e.name, q.acci_y AS px, q.acci_x AS py, e.x1, e.y1, e.x2, e.y2,
         CASE WHEN e.len2 = 0 THEN 0.0
              ELSE least(1.0, greatest(0.0, ((q.acci_y - e.x1) * (e.x2 - e.x1) + (q.acci_x - e.y1) * (e.y2 - e.y1)) / e.len2)) END AS tt
  FROM q, e2 e),
d AS (
  SELECT rid, feature_pos, name,
         min(CASE WHEN (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1) = 0
                       AND px BETWEEN least(x1, x2) AND greatest(x1, x2) AND py BETWEEN least(y1, y2) AND greatest(y1, y2) THEN 0.0
                  ELSE sqrt(power(px - (x1 + tt * (x2 - x1)), 2) + power(py - (y1 + tt * (y2 - y1)), 2)) END) AS dist
  FROM pe GROUP BY rid, feature_pos, name),
best AS (SELECT rid, arg_min({'feature_pos': feature_pos, 'name': name, 'dist': dist}, (dist, feature_pos)) AS b FROM d GROUP BY rid)
SELECT q.acci_id, q.acci_x, q.acci_y, best.b.feature_pos AS nearest_feature_pos, best.b.name AS nearest_community,
       best.b.dist AS distance_deg
FROM q JOIN best ON best.rid = q.rid
