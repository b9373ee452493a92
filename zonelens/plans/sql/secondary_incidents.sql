WITH timed AS (
  SELECT acci_id, {{flex(acci_time)}} AS t, acci_y AS x, acci_x AS y FROM {{current_reports}} WHERE acci_x IS NOT NULL AND acci_y IS NOT NULL
), pairs AS (
  SELECT b.acci_id, b.t AS incident_time, a.acci_id AS primary_id, epoch(b.t - a.t) / 60 AS minutes_after,
         sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance_deg,
         row_number() OVER (PARTITION BY b.acci_id ORDER BY a.t DESC, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2), a.acci_id) AS k
  FROM timed b JOIN timed a ON floor(epoch(a.t) / 7200) BETWEEN floor(epoch(b.t) / 7200) - 1 AND floor(epoch(b.t) / 7200)
  WHERE a.t < b.t AND a.t >= b.t - INTERVAL 120 MINUTE AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 1.0 / 16384
)
SELECT acci_id, incident_time, primary_id, minutes_after, distance_deg FROM pairs WHERE k = 1
