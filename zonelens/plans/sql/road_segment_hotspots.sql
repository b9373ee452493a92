WITH roads AS (
  SELECT * FROM road_segments WHERE len(path) >= 2 AND len(list_filter(path, lambda p: p IS NULL OR p.lon IS NULL OR p.lat IS NULL)) = 0
), edges AS (
  SELECT segment_id, path[i].lon AS x1, path[i].lat AS y1, path[i + 1].lon - path[i].lon AS dx, path[i + 1].lat - path[i].lat AS dy
  FROM roads, range(1, len(path)) t(i)
), points AS (
  SELECT acci_y AS x, acci_x AS y, count(*) AS n FROM incident_reports WHERE acci_x IS NOT NULL AND acci_y IS NOT NULL GROUP BY ALL
), near AS (
  SELECT x, y, n, segment_id, CASE WHEN dx = 0 AND dy = 0 THEN 0 ELSE greatest(0, least(1, ((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy))) END AS t,
         sqrt((x - x1 - t * dx) ** 2 + (y - y1 - t * dy) ** 2) AS d
  FROM points JOIN edges ON x BETWEEN least(x1, x1 + dx) - 0.002 AND greatest(x1, x1 + dx) + 0.002
                        AND y BETWEEN least(y1, y1 + dy) - 0.002 AND greatest(y1, y1 + dy) + 0.002
), least_far AS (SELECT *, min(d) OVER (PARTITION BY x, y) AS m FROM near WHERE d <= 1.0 / 512
), found AS (SELECT x, y, n, min(segment_id) AS segment_id FROM least_far WHERE d < m + 1e-12 GROUP BY x, y, n
), counts AS (SELECT segment_id, sum(n) AS incidents FROM found GROUP BY segment_id
), network AS (SELECT sum(coalesce(incidents, 0)) / sum(length_m) AS rate FROM roads LEFT JOIN counts USING (segment_id) WHERE length_m > 0)
SELECT segment_id, road_name, road_class, CAST(incidents AS BIGINT) AS incidents,
       CASE WHEN length_m > 0 THEN incidents * 1000 / length_m END AS incidents_per_km,
       coalesce(length_m > 0 AND incidents / length_m >= 3 * rate, false) AS hot
FROM counts JOIN roads USING (segment_id), network
