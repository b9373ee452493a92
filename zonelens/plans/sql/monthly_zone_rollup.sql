WITH r AS (SELECT community, CAST(date_trunc('month', t) AS DATE) AS month
           FROM (SELECT community, {{flex(acci_time)}} AS t FROM {{zoned_incidents}}) WHERE t IS NOT NULL)
SELECT 'zone_month' AS level, community, month, count(*) AS incident_count FROM r GROUP BY community, month
UNION ALL SELECT 'zone', community, NULL, count(*) FROM r GROUP BY community
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM r
