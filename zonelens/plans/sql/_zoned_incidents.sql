-- Zoned incident rows by brute force (even-odd rule per polygon part, edges excluded).
WITH numbered_reports AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM incident_reports),
hits AS (SELECT DISTINCT rid, feature_pos, name FROM {{point_tests}} WHERE NOT on_edge AND crossings % 2 = 1)
SELECT p.acci_id, p.acci_time, p.acci_name, p.acci_x, p.acci_y, p.category, p.received_at, p.source_file,
       coalesce(h.name, 'Unspecified') AS community
FROM numbered_reports p LEFT JOIN hits h ON h.rid = p.rid
