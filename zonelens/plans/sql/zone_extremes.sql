WITH p AS (SELECT * FROM {{density_points}})
SELECT 'incident_count' AS measure, 'max' AS extreme, arg_min(community, (-incident_count, community)) AS community, CAST(max(incident_count) AS DOUBLE) AS value FROM p
UNION ALL SELECT 'incident_count', 'min', arg_min(community, (incident_count, community)), CAST(min(incident_count) AS DOUBLE) FROM p
UNION ALL SELECT 'population_density', 'max', arg_min(community, (-population_density, community)), max(population_density) FROM p
UNION ALL SELECT 'population_density', 'min', arg_min(community, (population_density, community)), min(population_density) FROM p
