-- Every numbered point against every polygon part whose bounding box holds it:
-- on_edge (the point lies on a segment) and crossings of the +x ray.
WITH feats AS (
  SELECT feature_pos, properties['CNAME_E'] AS name,
         json_transform(CASE WHEN geometry.type = 'Polygon' THEN '[' || geometry.coordinates || ']'
                             WHEN geometry.type = 'MultiPolygon' THEN geometry.coordinates END,
                        '[[[["DOUBLE"]]]]') AS parts
  FROM zone_features WHERE geometry IS NOT NULL
), parts AS (
  SELECT feature_pos, name, pi, parts[pi] AS part FROM feats, range(1, len(parts) + 1) t(pi) WHERE parts IS NOT NULL
), rings AS (
  SELECT feature_pos, name, pi, part[ri] AS ring FROM parts, range(1, len(part) + 1) t(ri)
), edges AS (
  SELECT feature_pos, name, pi, ring[vi][1] AS x1, ring[vi][2] AS y1,
         ring[(vi % len(ring)) + 1][1] AS x2, ring[(vi % len(ring)) + 1][2] AS y2
  FROM rings, range(1, len(ring) + 1) t(vi)
), boxes AS (
  SELECT feature_pos, pi, least(min(x1), min(x2)) AS x0, greatest(max(x1), max(x2)) AS x9,
         least(min(y1), min(y2)) AS y0, greatest(max(y1), max(y2)) AS y9
  FROM edges GROUP BY feature_pos, pi
)
SELECT q.rid, e.feature_pos, e.name, e.pi,
       bool_or((e.x2 - e.x1) * (q.y - e.y1) - (q.x - e.x1) * (e.y2 - e.y1) = 0
               AND q.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
               AND q.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
       sum(CASE WHEN (e.y1 > q.y) <> (e.y2 > q.y)
                 AND (((e.x2 - e.x1) * (q.y - e.y1) - (q.x - e.x1) * (e.y2 - e.y1)) > 0) = (e.y2 > e.y1)
                THEN 1 ELSE 0 END) AS crossings
FROM (SELECT rid, acci_y AS x, acci_x AS y FROM numbered_reports) q
JOIN boxes b ON q.x BETWEEN b.x0 AND b.x9 AND q.y BETWEEN b.y0 AND b.y9
JOIN edges e ON e.feature_pos = b.feature_pos AND e.pi = b.pi
GROUP BY q.rid, e.feature_pos, e.name, e.pi
