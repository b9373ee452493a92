WITH c AS (SELECT community, category, count(*) AS incident_count FROM {{zoned_incidents}} GROUP BY community, category)
SELECT community, category, incident_count, CAST(sum(incident_count) OVER (PARTITION BY community) AS BIGINT) AS zone_total,
       incident_count / sum(incident_count) OVER (PARTITION BY community) AS share
FROM c
