WITH numbered_reports AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM incident_reports),
hits AS (SELECT DISTINCT rid, feature_pos, coalesce(name, 'Unspecified') AS name FROM {{point_tests}} WHERE NOT on_edge AND crossings % 2 = 1),
pairs AS (SELECT DISTINCT a.rid, least(a.name, b.name) AS community_a, greatest(a.name, b.name) AS community_b
          FROM hits a JOIN hits b ON a.rid = b.rid AND a.feature_pos < b.feature_pos WHERE a.name <> b.name)
SELECT community_a, community_b, count(*) AS incidents FROM pairs GROUP BY ALL
