WITH numbered_reports AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM incident_reports),
on_b AS (SELECT DISTINCT rid, feature_pos, name FROM {{point_tests}} WHERE on_edge)
SELECT feature_pos, any_value(name) AS community, count(*) AS boundary_points FROM on_b GROUP BY feature_pos
